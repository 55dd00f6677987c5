"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages
except the last preserve the input columns, regardless of their names. Every stage processes full
texts, accepts nulls in any column and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, struct, when

from tallymill.llm import recipe
from tallymill.llm.bpe import with_token_ids
from tallymill.llm.quality import fit_quality_model, with_quality
from tallymill.llm.simhash import drop_near_duplicates
from tallymill.llm.suffix_dedup import remove_spans_as_text, with_repeated_spans
from tallymill.llm.tokenizing import tokenizer_path
from tallymill.session import create_session
from tallymill.sources.scratch import stage
from tallymill.sources.tables import load_table, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules. Null and short texts are dropped.

    Duplicate rows are either all kept or all dropped.
    """
    model = fit_quality_model(docs, recipe.load_quality_labels(spark, sf_dir))
    return (
        with_quality(_pack_as_struct(docs), model, "doc.text")
        .filter("kept")
        .select("doc.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the lowest id in each SimHash group.

    Duplicate rows form one group, as do all texts without words. Null ids sort last.
    """
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage and drop documents that become empty.

    A passage must be over 50 words or at least 400 bytes long. Documents with no repeated passage
    are unchanged, even if their text is null or empty.
    """
    docs_with_spans = with_repeated_spans(
        _pack_as_struct(docs),
        recipe.PASSAGE_SEARCH_BYTES,
        id_column="doc.doc_id",
        text_column="doc.text",
    )
    text = col("doc.text")
    cleaned_text = col("rest")
    has_repeats = size("repeats") > 0
    cleaned_text_expr = remove_spans_as_text(
        when(has_repeats, text), "repeats", recipe.is_copied_passage
    )
    cleaned_doc = col("doc").withField("text", cleaned_text)
    if "n_chars" in docs.columns:
        cleaned_doc = cleaned_doc.withField(
            "n_chars", length(cleaned_text).cast("bigint")
        )
    is_unchanged = ~has_repeats | (cleaned_text == text)
    output_docs = when(is_unchanged, array("doc")).when(
        cleaned_text != "", array(cleaned_doc)
    )
    return docs_with_spans.withColumn("rest", cleaned_text_expr).select(
        inline(output_docs)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning one row per sampled copy in shuffled shards.

    Null is treated as a separate source, and duplicate rows are sampled together.
    """
    mix = recipe.build_default_mix(
        _pack_as_struct(docs), "doc.doc_id", "doc.text", "doc.source"
    )
    return mix.documents.select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the `text` column with `token_ids` and `n_tokens`. Null text produces no ids."""
    encoded = with_token_ids(docs, tokenizer_path(recipe.TOKENIZER)).drop("text")
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table, materializing each result in the shared directory."""
    docs = load_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="a folder with the Parquet tables documents and labels"
    )
    parser.add_argument("output", help="the Parquet table to write")
    args = parser.parse_args()
    write_table(run(create_session("tallymill corpus"), args.tables), args.output)


def _pack_as_struct(docs: DataFrame) -> DataFrame:
    """Pack each row into a `doc` struct to avoid name collisions with columns added by operators."""
    return docs.select(struct("*").alias("doc"))


if __name__ == "__main__":
    main()
