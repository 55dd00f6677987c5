import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, size

from tallymill.llm import string_merge
from tallymill.llm.string_merge import decode_run, encode_run, merge_runs
from tallymill.llm.suffix_dedup import (
    block_widths,
    remove_spans_as_bytes,
    plan_range_partitions,
    remove_spans_as_text,
    with_repeated_spans,
)
from tallymill.llm.suffixes import SuffixSampler
from tallymill.llm.texts import utf8
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows


def reference_repeats(texts, window):
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window]
        for data in encoded_texts
        for i in range(len(data) - window + 1)
    )
    for text_bytes in encoded_texts:
        mask = bytearray(len(text_bytes))
        for i in range(len(text_bytes) - window + 1):
            if counts[text_bytes[i : i + window]] > 1:
                mask[i : i + window] = b"x" * window
        yield [
            {"start": run.start(), "end": run.end()} for run in re.finditer(b"x+", mask)
        ]


def reference_passages(texts, window, min_words):
    def find_minimal_word_spans(text_bytes):
        words = list(re.finditer(rb"\S+", text_bytes))
        return [
            (first.end() - 1, last.start() + 1)
            for first, last in zip(words, words[min_words - 1 :])
        ]

    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start:end]
        for data in encoded_texts
        for start, end in find_minimal_word_spans(data)
    )
    for text_bytes, repeats in zip(encoded_texts, reference_repeats(texts, window)):
        byte_mask = bytearray(len(text_bytes))
        spans = [
            (a, b)
            for a, b in find_minimal_word_spans(text_bytes)
            if counts[text_bytes[a:b]] > 1
        ]
        for start, end in [*spans, *(span.values() for span in repeats)]:
            byte_mask[start:end] = b"x" * (end - start)
        words = list(re.finditer(rb"\S+", text_bytes))
        word_mask = "".join(
            "x" if any(byte_mask[slice(*word.span())]) else "-" for word in words
        )
        yield [
            {"start": words[run.start()].start(), "end": words[run.end() - 1].end()}
            for run in re.finditer("x+", word_mask)
        ]


def assert_passages_match_reference(spark, texts, window, min_words, **options):
    docs_df = documents(spark, enumerate(texts), 4)
    result_df = with_repeated_spans(docs_df, window, min_words=min_words, **options)
    expected = zip(
        reference_repeats(texts, window), reference_passages(texts, window, min_words)
    )
    assert [
        row[1:] for row in rows(result_df, "doc_id", "repeats", "passages")
    ] == list(expected)


def assert_repeats_match_reference(spark, texts, window, **options):
    result_df = with_repeated_spans(
        documents(spark, enumerate(texts), 4), window, **options
    )
    assert rows(result_df, "doc_id", "repeats") == list(
        enumerate(reference_repeats(texts, window))
    )


def generate_sorted_runs(n_runs, prefix=b""):
    rng = random.Random(n_runs)

    def generate_pair():
        return prefix + bytes(rng.choices(b"ab\0", k=rng.randrange(9))), rng.randbytes(
            3
        )

    return [
        sorted(generate_pair() for _ in range(rng.randrange(80))) for _ in range(n_runs)
    ]


@pytest.mark.parametrize("n_runs", [0, 1, 2, 5, 16, 37])
def test_merged_runs_are_sorted_with_correct_lcp_lengths(n_runs):
    runs = generate_sorted_runs(n_runs)
    merged = list(merge_runs([decode_run(encode_run(run)) for run in runs]))
    keys = [key for _, key, _ in merged]
    assert keys == sorted(keys)
    assert sorted(entry[1:] for entry in merged) == sorted(
        pair for run in runs for pair in run
    )
    expected_lcps = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *keys], keys)
    ]
    assert [lcp for lcp, _, _ in merged] == expected_lcps


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    runs = [
        list(decode_run(encode_run(run)))
        for run in generate_sorted_runs(16, prefix=b"p" * 1000)
    ]
    original_common_prefix = string_merge.common_prefix
    compared_lengths = []

    def common_prefix_spy(a, b, known):
        compared_lengths.append(original_common_prefix(a, b, known) - known)
        return known + compared_lengths[-1]

    monkeypatch.setattr(string_merge, "common_prefix", common_prefix_spy)
    merged = list(merge_runs([iter(run) for run in runs]))
    input_lcp_total = sum(lcp for run in runs for lcp, _, _ in run)
    assert sum(compared_lengths) == sum(lcp for lcp, _, _ in merged) - input_lcp_total


@pytest.mark.parametrize("window", [8, 13, 24])
def test_binary_alphabet_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", k=rng.randrange(2 ** (window // 3 + 2))))
        for _ in range(40)
    ]
    assert_repeats_match_reference(spark, texts, window, task_bytes=100_000)


def test_overlapping_excerpts_match_brute_force(spark, tiny_batches):
    rng = random.Random(1)
    source = generate_text(0, 900)
    starts = [rng.randrange(len(source) - 500) for _ in range(30)]
    excerpts = [source[start : start + rng.randint(330, 470)] for start in starts]
    texts = [
        f"{generate_text(i, 70)}{excerpt}{i}" for i, excerpt in enumerate(excerpts)
    ]
    assert_repeats_match_reference(
        spark, [*texts, *EDGE_CASE_TEXTS], 400, task_bytes=20_000
    )


@pytest.mark.parametrize(
    "n_ranges, widths",
    [
        (1, [1]),
        (4096, [1]),
        (4097, [65, 1]),
        (10**6, [1000, 1]),
        (10**9, [10**6, 1000, 1]),
    ],
)
def test_block_widths_minimize_levels_and_balance_fan_out(n_ranges, widths):
    assert block_widths(n_ranges, 4096) == widths


@pytest.mark.parametrize("fan_out", [2, 3, 5])
def test_multilevel_shuffle_matches_brute_force(spark, fan_out):
    rng = random.Random(fan_out)
    source = generate_text(0, 3000)
    starts = [rng.randrange(len(source)) for _ in range(150)]
    texts = [
        f"{generate_text(i, 200)}{source[start : start + 90]}"
        for i, start in enumerate(starts, 1)
    ]
    texts += [*EDGE_CASE_TEXTS, *[generate_text(999, 100)] * 80]
    result_df = with_repeated_spans(
        documents(spark, enumerate(texts), 4), 40, 200_000, fan_out
    )
    assert (
        len(re.findall(r"^\(\d+\) MapInArrow", physical_plan(result_df), re.MULTILINE))
        > 2
    )
    assert rows(result_df, "doc_id", "repeats") == list(
        enumerate(reference_repeats(texts, 40))
    )


def test_repeats_respect_minimum_length_and_document_boundaries(spark):
    a, b, c = (random.Random(seed).randbytes(200).hex() for seed in range(3))
    texts = [f"<{a}>", f"[{a}]", f"<{b[1:]}>", f"[{b[1:]}]", c, c[:200], c[200:]]
    actual = rows(
        with_repeated_spans(documents(spark, enumerate(texts), 1)), "doc_id", "repeats"
    )
    assert [spans for _, spans in actual] == [[{"start": 1, "end": 401}]] * 2 + [[]] * 5


def test_finds_repeats_within_long_text(spark):
    assert_repeats_match_reference(
        spark,
        [
            generate_text(1, 40_000)
            + generate_text(2, 100)
            + generate_text(3, 9000)
            + generate_text(2, 100)
        ],
        400,
    )


def test_long_periodic_text_yields_single_span(spark):
    assert_repeats_match_reference(
        spark, [f"<{'ab' * 150_000}>", "c" * 400, "d" * 401], 400
    )


def test_skewed_passage_is_split_across_ranges_and_matches_reference(spark):
    passage = generate_text(0, 30)[:90]
    texts = [
        f"{generate_text(i, 12)[-45:]}{passage}{generate_text(-i - 9000, 12)[:45]}"
        for i in range(4000)
    ]
    keyed_df = documents(spark, enumerate(texts)).select(
        col("doc_id").alias("key"), utf8("text").alias("text")
    )

    def get_max_group_size(sampler):
        distinct_suffixes = {
            suffix[2:] for suffix in sampler.suffixes([text.encode() for text in texts])
        }
        return max(
            Counter(
                key[: sampler.core_lengths[key[0]]] for key, _ in distinct_suffixes
            ).values()
        )

    sampler, _ = plan_range_partitions(keyed_df, SuffixSampler(100), task_bytes=200_000)
    assert get_max_group_size(SuffixSampler(100)) > 3000
    assert get_max_group_size(sampler) < 1000
    assert_repeats_match_reference(spark, texts, 100, task_bytes=200_000)


def test_partial_utf8_character_is_kept_in_bytes_and_dropped_from_text(spark):
    # The two accented letters have the same UTF-8 leading byte.
    docs_df = documents(spark, [(1, "x 12345678é!"), (2, "y-12345678è?"), (3, None)])
    result_df = with_repeated_spans(docs_df, 8).select(
        "doc_id",
        remove_spans_as_bytes("text", "repeats").alias("b"),
        remove_spans_as_text("text", "repeats"),
    )
    assert rows(result_df) == [
        (1, b"x \xa9!", "x !"),
        (2, b"y-\xa8?", "y-?"),
        (3, b"", ""),
    ]


def test_repeats_handle_edge_case_ids_empty_input_and_conflicting_columns(spark):
    records = [
        (1, "copied text"),
        (1, "copied text"),
        (1, "another one"),
        (None, "copied text!"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, records), "_key", "key", "id", "start", "repeats"
    )
    result_df = with_repeated_spans(docs_df, 8)
    assert rows(result_df.select("doc_id", size("repeats"))) == [
        (None, 1),
        (1, 0),
        (1, 1),
        (1, 1),
    ]
    assert_columns_unchanged(result_df, "_key", "key", "id", "start")
    assert with_repeated_spans(docs_df.limit(0)).collect() == []


@pytest.mark.parametrize("fan_out", [3, 4096])
def test_passages_near_byte_and_word_thresholds_match_brute_force(
    spark, tiny_batches, fan_out
):
    rng = random.Random(fan_out)
    source = generate_text(0, 2000)
    starts = [rng.randrange(len(source) - 600) for _ in range(60)]
    excerpts = [source[start : start + rng.randint(280, 600)] for start in starts]
    texts = [
        f"{generate_text(i, 70 * (i % 2))}{excerpt}"
        for i, excerpt in enumerate(excerpts, 1)
    ]
    assert_passages_match_reference(
        spark, [*texts, *EDGE_CASE_TEXTS], 400, 51, task_bytes=20_000, fan_out=fan_out
    )


def test_long_text_has_no_spurious_self_matches(spark):
    result_df = with_repeated_spans(
        documents(spark, [(1, generate_text(1, 40_000))]), min_words=51
    )
    assert rows(result_df, "repeats", "passages") == [([], [])]


def test_overlapping_short_passages_do_not_form_long_repeat(spark):
    words = [f"w{i:04}" for i in range(70)]
    texts = [" ".join(words), " ".join(words[:65]), " ".join(words[5:])]
    result_df = with_repeated_spans(
        documents(spark, enumerate(texts)), min_words=51
    ).filter("doc_id = 0")
    assert rows(result_df, "repeats", "passages") == [([], [{"start": 0, "end": 419}])]


@pytest.mark.parametrize("shared_words", [9, 14])
def test_skewed_word_sequence_is_split_across_ranges_and_matches_reference(
    spark, shared_words
):
    texts = [
        f"{generate_text(i, 8)} {generate_text(0, shared_words)} {generate_text(i + 9000, 8)}"
        for i in range(1, 4000)
    ]
    keyed_df = documents(spark, enumerate(texts)).select(
        col("doc_id").alias("key"), utf8("text").alias("text")
    )

    def get_max_group_size(sampler):
        distinct_suffixes = {
            suffix[2:] for suffix in sampler.suffixes([text.encode() for text in texts])
        }
        return max(
            Counter(
                key[: sampler.core_length(key)] for key, _ in distinct_suffixes
            ).values()
        )

    sampler, _ = plan_range_partitions(
        keyed_df, SuffixSampler(100, words=13), task_bytes=200_000
    )
    assert get_max_group_size(SuffixSampler(100, words=13)) > 3000
    assert get_max_group_size(sampler) < 1000
    assert_passages_match_reference(spark, texts, 100, 13, task_bytes=200_000)


def test_passages_handle_edge_case_ids_empty_input_and_conflicting_columns(spark):
    records = [(1, "a b c d e"), (1, "a b c d e"), (1, "b c d e f"), (None, None)]
    docs_df = with_conflicting_columns(documents(spark, records), "short", "passages")
    result_df = with_repeated_spans(docs_df, min_words=5)
    assert rows(result_df.select("doc_id", size("passages"))) == [
        (None, 0),
        (1, 0),
        (1, 1),
        (1, 1),
    ]
    assert_columns_unchanged(result_df, "short")
    assert_columns_unchanged(with_repeated_spans(docs_df), "short", "passages")
    assert with_repeated_spans(docs_df.limit(0), min_words=5).collect() == []
