import itertools
import json
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tallymill.llm import tokenizing
from tallymill.llm.bpe import with_decoded_text, with_token_ids
from tallymill.llm.bpe_automaton import compile_merges
from tallymill.llm.tokenizing import (
    drops_whitespace,
    supports_stem_encoding,
    tokenizer_path,
)
from tallymill.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows


def apply_merges(symbols, merges):
    for left, right in merges:
        merged = []
        for symbol in symbols:
            if merged and (merged[-1], symbol) == (left, right):
                merged[-1] += symbol
            else:
                merged.append(symbol)
        symbols = merged
    return symbols


@pytest.mark.parametrize("word_end", ["", "</w>"])
@pytest.mark.parametrize("seed", range(12))
def test_automaton_matches_random_merges_applied_sequentially(seed, word_end):
    rng, merges = random.Random(seed), []
    tokens = sorted({"a", "b", f"a{word_end}", f"b{word_end}"})
    while len(merges) < 25:
        left = rng.choice([t for t in tokens if "<" not in t])
        right = rng.choice(tokens)
        if (
            left + right not in tokens
            and len((left + right).removesuffix(word_end)) < 7
        ):
            merges.append((left, right))
            tokens.append(left + right)
    automaton = compile_merges(
        {token: i for i, token in enumerate(tokens)}, merges, word_end
    )
    for length in range(1, 10):
        for *prefix, last in itertools.product("ab", repeat=length):
            actual = [tokens[i] for i in automaton.encode("".join([*prefix, last]))]
            assert actual == apply_merges([*prefix, last + word_end], merges)


def test_automaton_rejects_invalid_merges_and_unknown_symbols():
    vocabulary = {
        token: i for i, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    with pytest.raises(ValueError, match="same token"):
        compile_merges(vocabulary, [("a", "b"), ("b", "c"), ("ab", "c"), ("a", "bc")])
    with pytest.raises(ValueError, match="comes before"):
        compile_merges(vocabulary, [("ab", "c"), ("a", "b")])
    with pytest.raises(ValueError, match="cannot spell"):
        compile_merges(vocabulary, [("a", "b")]).encode("abx")


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoding_and_decoding_match_reference_tokenizer(spark, name, by_word):
    path = tokenizer_path(f"{name}.json")
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(path)
    assert drops_whitespace(tokenizer) == supports_stem_encoding(tokenizer) == by_word
    random_texts = [
        "".join(map(chr, rng.choices(range(limit), k=2000)))
        for limit in (128, 900, 50_000)
    ]
    fragments = [*"aSTé1 .,!'<>|\u0301İ", "'LL", "<|endoftext|>", "<|EndOfText|>", " "]
    random_texts.append("".join(rng.choices(fragments, k=30_000)))
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(1, 60_000),
        generate_text(2, 5000).replace(" ", ""),
    ]
    result_df = with_decoded_text(
        with_token_ids(documents(spark, enumerate(texts)), path), path
    )
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    expected = [
        (i, ids, tokenizer.decode(ids, False)) for i, ids in enumerate(encodings)
    ]
    assert rows(result_df, "doc_id", "token_ids", "decoded") == expected


@pytest.mark.usefixtures("tiny_batches")
def test_cache_eviction_does_not_change_token_ids(
    spark, monkeypatch, tokenizer_file, library_ids
):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 30_000)
    texts = [generate_text(i, 200) for i in range(30)]
    result_df = with_token_ids(documents(spark, enumerate(texts), 1), tokenizer_file)
    assert rows(result_df, "doc_id", "token_ids") == list(
        enumerate(map(library_ids, texts))
    )


def test_decoding_skips_unknown_and_null_ids(spark, tokenizer_file):
    token_ids = [None, [], [320, None, -1, 10**6, 49407], [321]]
    encoded_df = create_small_df(
        spark, enumerate(token_ids), "doc_id bigint, token_ids array<int>"
    )
    actual = rows(with_decoded_text(encoded_df, tokenizer_file), "doc_id", "decoded")
    assert actual == list(enumerate(["", "", "a</w> <|endoftext|>", "b</w>"]))


def test_rejects_unsupported_tokenizer_config(spark, tmp_path, tokenizer_file):
    spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        with_token_ids(documents(spark, []), str(tmp_path / "dropout.json"))


def test_handles_edge_case_ids_empty_input_and_column_conflicts(spark, tokenizer_file):
    data = [(None, None), (1, "a"), (1, "a")]
    docs = with_conflicting_columns(
        documents(spark, data), "token_ids", "decoded", "ids"
    )
    result_df = with_decoded_text(with_token_ids(docs, tokenizer_file), tokenizer_file)
    assert rows(result_df, "doc_id", "decoded") == [
        (None, ""),
        (1, "a</w>"),
        (1, "a</w>"),
    ]
    assert_columns_unchanged(result_df, "ids")
    assert with_token_ids(docs.limit(0), tokenizer_file).collect() == []
