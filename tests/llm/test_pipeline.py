import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallymill.sources.scratch import stage
from tallymill.sources.tables import load_table, create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_queries import SCHEMAS
from tests.llm.test_suffix_dedup import reference_repeats
from tests.support import rows

CONFLICTING_COLUMNS = (
    "doc",
    "kept",
    "n_words",
    "repeats",
    "rest",
    "epoch",
    "shard",
    "_key",
    "component_id",
)


def make_documents_df(spark, data):
    records = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in data]
    return create_small_df(spark, records, SCHEMAS["documents"]).repartition(3)


def test_each_stage_transforms_previous_stage_output(spark, tables, library_ids):
    results = [load_table(spark, tables, "documents")]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], tables)))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    raw, filtered, deduplicated, trimmed, mixed = (
        rows(df, "doc_id", "text") for df in results[:-1]
    )

    assert set(deduplicated) < set(filtered) < set(raw)
    assert len({text for _, text in deduplicated}) == len(deduplicated) > len(raw) / 2
    assert any(reference_repeats([text for _, text in deduplicated], 400))
    assert not any(reference_repeats([text for _, text in trimmed], 400))
    assert set(mixed) < set(trimmed) and len(mixed) > len(trimmed)
    expected = [(doc_id, library_ids(text)) for doc_id, text in mixed]
    assert rows(results[-1], "doc_id", "token_ids") == expected
    assert rows(corpus_pipeline.run(spark, tables), "doc_id", "token_ids") == expected


@pytest.mark.parametrize(
    "passage", [generate_text(1, 51), generate_text(1, 90).replace(" ", "")]
)
def test_removes_repeated_passage_and_preserves_other_texts(spark, tables, passage):
    phrase = generate_text(3, 50)
    unchanged = [
        (4, generate_text(2, 300)),
        (5, None),
        (6, ""),
        (7, f"<{phrase}>"),
        (8, f"[{phrase}]"),
    ]
    data = [(1, f"é[{passage}]"), (2, f"({passage})"), (3, passage), *unchanged]
    result_df = corpus_pipeline.remove_repeated_passages(
        spark, make_documents_df(spark, data), tables
    )
    assert rows(result_df) == rows(
        make_documents_df(spark, [(1, "é[]"), (2, "()"), *unchanged])
    )


@pytest.mark.parametrize("apply", [apply for _, apply in corpus_pipeline.STAGES])
def test_handles_edge_case_rows_empty_input_and_column_conflicts(spark, tables, apply):
    data = [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (None, generate_text(1, 40_000)),
        *[(9100, generate_text(2, 90))] * 2,
    ]
    null_row_df = spark.range(1).select(*[lit(None)] * 5)
    docs = with_conflicting_columns(
        make_documents_df(spark, data).union(null_row_df), *CONFLICTING_COLUMNS
    )
    result_df = stage(apply(spark, docs, tables))
    assert_columns_unchanged(result_df, *CONFLICTING_COLUMNS)
    assert result_df.columns == docs.columns or apply is corpus_pipeline.encode_tokens
    assert apply(spark, docs.limit(0), tables).collect() == []
