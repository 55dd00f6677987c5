"""Tests for the named queries against sample and empty tables."""

import hashlib
import string
import struct
import zlib
from collections import Counter
from itertools import accumulate

import pytest
from pyarrow import parquet

from tallymill.llm import queries
from tallymill.llm.quality import QUALITY_METRICS
from tallymill.llm.recipe import URL_RULES
from tallymill.sources.tables import load_table, create_small_df, table_path
from tests.llm.corpora import documents, split_words
from tests.llm.test_quality import plain_measures
from tests.llm.test_simhash import reference_components, reference_fingerprint
from tests.llm.test_suffix_dedup import reference_passages, reference_repeats
from tests.support import assert_matches_sql, frame, rows

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


@pytest.fixture(scope="module")
def texts(spark, tables):
    """Return the sample texts, where each text's index equals its doc_id."""
    doc_ids, doc_texts = zip(
        *rows(load_table(spark, tables, "documents"), "doc_id", "text")
    )
    assert doc_ids == tuple(range(len(doc_ids)))
    return doc_texts


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_quality_verdicts(spark, tables, texts):
    scored_df = queries.quality_verdicts(spark, tables)
    assert [row[1:] for row in rows(scored_df, "doc_id", *QUALITY_METRICS)] == [
        *map(plain_measures, texts)
    ]
    labelled_pdf = frame(scored_df.join(load_table(spark, tables, "labels"), "doc_id"))
    assert (labelled_pdf.kept == labelled_pdf.quality)[
        ~labelled_pdf.base_failed
    ].mean() > 0.95


def test_source_mix(spark, tables, texts):
    mix_pdf = frame(queries.source_mix(spark, tables).orderBy("doc_id"))
    assert list(mix_pdf["size"]) == [len(split_words(text)) for text in texts]
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    assert mix_pdf.groupby("source").target.first().sum() == pytest.approx(
        1.5 * mix_pdf["size"].sum()
    )
    for _, source_pdf in mix_pdf.groupby("source"):
        assert set(source_pdf.source_size) == {source_pdf["size"].sum()}
        assert (
            abs(source_pdf.taken.sum() - source_pdf.target.max())
            <= source_pdf["size"].max() / 2
        )


def test_repeat_removal(spark, tables, texts):
    expected = []
    passages = list(reference_passages(texts, 400, 51))
    for doc_id, (text, spans) in enumerate(zip(texts, reference_repeats(texts, 400))):
        deduplicated = bytearray(text_bytes := text.encode())
        for span in reversed(spans):
            del deduplicated[span["start"] : span["end"]]
        removal_stats = len(text_bytes), len(text_bytes) - len(deduplicated), len(spans)
        passage_stats = len(passages[doc_id]), sum(
            passage["end"] - passage["start"] for passage in passages[doc_id]
        )
        expected.append(
            (
                doc_id,
                *removal_stats,
                hashlib.sha256(deduplicated).hexdigest(),
                *passage_stats,
            )
        )
    assert rows(queries.repeat_removal(spark, tables)) == expected


def test_repeat_removal_reports_passages_over_50_words_regardless_of_byte_length(
    spark, tmp_path
):
    # Synthetic texts: two share 51 single-letter words, and two share only 50.
    over_limit = " ".join(string.ascii_letters[:51])
    at_limit = " ".join(string.ascii_letters[:1:-1])
    texts = [
        f"0 {over_limit} 1",
        f"2\n{over_limit}",
        f"3 {at_limit} 4",
        f"5 {at_limit} 6",
        None,
    ]
    table = documents(spark, enumerate(texts)).toArrow()
    parquet.write_table(table, table_path(tmp_path, "documents"))
    result_df = queries.repeat_removal(spark, str(tmp_path))
    metrics = rows(result_df, "doc_id", "n_removed", "n_passages", "n_passage_bytes")
    assert [row[1:] for row in metrics] == [(0, 1, 101)] * 2 + [(0, 0, 0)] * 3


def test_bpe_round_trip(spark, tables, texts, library_ids):
    actual = rows(
        queries.bpe_round_trip(spark, tables), "doc_id", "n_tokens", "ids_sha256"
    )
    encodings = enumerate(map(library_ids, texts))
    assert actual == [
        (i, len(ids), hashlib.sha256(pack_ids(ids)).hexdigest()) for i, ids in encodings
    ]


def test_shuffled_shards(spark, tables, texts):
    sharded_rows = rows(
        queries.shuffled_shards(spark, tables), "doc_id", "size", "text_crc32", "shard"
    )
    encoded_texts = enumerate(text.encode() for text in texts)
    assert [row[:3] for row in sharded_rows] == [
        (i, len(data) + 8, zlib.crc32(data)) for i, data in encoded_texts
    ]
    rows_per_shard = Counter(row[3] for row in sharded_rows)
    assert sorted(rows_per_shard) == list(range(24))
    assert max(rows_per_shard.values()) - min(rows_per_shard.values()) <= 1


def test_warc_round_trip(spark, tables):
    assert_matches_sql(
        queries.warc_round_trip(spark, tables), tables, queries.PAYLOAD_REVISITS_SQL
    )


def test_top_inner_products(spark, tables):
    result_df = queries.top_inner_products(spark, tables)
    assert_matches_sql(result_df, tables, queries.TOP_INNER_PRODUCTS_SQL)


def test_url_verdicts(spark, tables):
    classified_pdf = frame(queries.url_verdicts(spark, tables))
    model_verdicts = classified_pdf.accept_probability.ge(0.5).map(
        {True: "allow", False: "block"}
    )
    assert list(classified_pdf.verdict) == list(
        classified_pdf.rule.map(URL_RULES).fillna(model_verdicts)
    )
    assert (model_verdicts == classified_pdf.verdict)[
        classified_pdf.rule.notna()
    ].mean() > 0.8


def test_simhash_groups(spark, tables, texts):
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected = zip(
        range(len(texts)),
        (f"{fp:016x}" for fp in fingerprints),
        reference_components(fingerprints, 2),
    )
    assert rows(queries.simhash_groups(spark, tables)) == list(expected)


def test_token_file_round_trip(spark, tables, texts, library_ids):
    encodings = [[*library_ids(text), 2] for text in texts]
    offsets = list(accumulate(map(len, encodings), initial=0))
    expected = [
        (i, offsets[i], len(ids), zlib.crc32(pack_ids(ids)))
        for i, ids in enumerate(encodings)
    ]
    assert rows(queries.token_file_round_trip(spark, tables)) == expected


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.source_mix,
        queries.repeat_removal,
        queries.bpe_round_trip,
        queries.shuffled_shards,
        queries.warc_round_trip,
        queries.top_inner_products,
        queries.url_verdicts,
        queries.simhash_groups,
        queries.token_file_round_trip,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    for name, schema in SCHEMAS.items():
        parquet.write_table(
            create_small_df(spark, [], schema).toArrow(), table_path(tmp_path, name)
        )
    assert query(spark, str(tmp_path)).collect() == []
