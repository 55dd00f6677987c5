"""Named queries that run each operator on a full table in `sf_dir`, using the `recipe` settings.

Texts and token ids are reported as digests, so that two runs can be compared cheaply.
"""

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.llm import recipe
from tallymill.llm.bpe import with_decoded_text, with_token_ids
from tallymill.llm.pivot_search import build_index, quantize, search
from tallymill.llm.quality import fit_quality_model, with_quality
from tallymill.llm.sharding import shuffle_into_shards
from tallymill.llm.simhash import near_duplicate_groups
from tallymill.llm.suffix_dedup import remove_spans_as_bytes, with_repeated_spans
from tallymill.llm.texts import document_key, utf8, word_count
from tallymill.llm.token_files import read_token_files, write_token_files
from tallymill.llm.tokenizing import tokenizer_path
from tallymill.llm.url_filter import fit_url_model, classify_urls, label_urls_by_rules
from tallymill.llm.warc import payload_digest, read_warc, write_warc
from tallymill.sources.scratch import temporary_path
from tallymill.sources.tables import load_table

# Bytes used by the id of a stored row, in addition to its text.
_ID_BYTES = 8


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, its score, and whether it passes the filter."""
    docs = _load_texts(spark, sf_dir)
    model = fit_quality_model(docs, recipe.load_quality_labels(spark, sf_dir))
    return with_quality(docs, model).drop("text")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its sampled size, in words."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    mix = recipe.build_default_mix(docs)
    join_key = struct(document_key("doc_id", "text"), xxhash64("source")).alias("key")
    epoch_counts = mix.documents.groupBy(join_key).agg(
        (F.max("epoch") + 1).alias("uses")
    )
    sources = broadcast(mix.sources.withColumnRenamed("source", "name"))
    return (
        docs.select("doc_id", "source", join_key, word_count("text").alias("size"))
        .join(epoch_counts, "key", "left")
        .join(sources, col("source").eqNullSafe(col("name")))
        .withColumn("taken", col("size") * zeroifnull("uses"))
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return substring deduplication statistics per document, and a digest of the remaining text.

    The last two columns measure copied passages. These cover the words in the removed spans, plus
    repeats of over 50 words that are below the byte threshold for removal.
    """
    spans_df = with_repeated_spans(
        _load_texts(spark, sf_dir),
        recipe.MIN_REPEAT_BYTES,
        min_words=recipe.MAX_REPEAT_WORDS + 1,
    )
    return spans_df.select(
        "doc_id",
        length(utf8("text")).cast("bigint").alias("n_bytes"),
        _total_span_bytes("repeats").alias("n_removed"),
        F.size("repeats").cast("bigint").alias("n_spans"),
        sha2(remove_spans_as_bytes("text", "repeats"), 256).alias("kept_sha256"),
        F.size("passages").cast("bigint").alias("n_passages"),
        _total_span_bytes("passages").alias("n_passage_bytes"),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = tokenizer_path(recipe.TOKENIZER)
    return with_decoded_text(
        with_token_ids(_load_texts(spark, sf_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _ids_sha256("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into shards of equal row counts."""
    return shuffle_into_shards(_load_texts(spark, sf_dir), recipe.N_SHARDS).select(
        "doc_id",
        (length(utf8("text")).cast("bigint") + _ID_BYTES).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


PAYLOAD_REVISITS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i : i + 4])::INTEGER + 1]
           FOR i IN range(1, 160, 5)
       ], '') AS payload_digest,
       if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM payloads
"""


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, and read them back."""
    path = temporary_path(spark, "archives")
    write_warc(load_table(spark, sf_dir, "pages"), path)
    is_revisit = col("record_type") == "revisit"
    size = when(is_revisit, col("payload_bytes")).otherwise(length("payload"))
    digest = when(is_revisit, col("payload_digest")).otherwise(
        payload_digest("payload")
    )
    return read_warc(spark, path).select(
        "page_id",
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
    )


TOP_INNER_PRODUCTS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({recipe.QUANTIZATION_SCALE} * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % {recipe.QUERY_ID_STEP} = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= {recipe.N_MATCHES}
"""


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top matches among all quantised embeddings, using every 50th id as a query."""
    vectors = load_table(spark, sf_dir, "embeddings").select(
        col("vec_id").alias("id"),
        quantize("embedding", recipe.QUANTIZATION_SCALE).alias("vector"),
    )
    queries = vectors.filter(col("id") % recipe.QUERY_ID_STEP == 0)
    return search(build_index(vectors), queries, recipe.N_MATCHES).withColumnRenamed(
        "id", "vec_id"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page by URL rule, or else by language models fitted on rule-labelled URLs."""
    pages = load_table(spark, sf_dir, "pages").select("page_id", "url")
    model = fit_url_model(label_urls_by_rules(pages, recipe.URL_RULES))
    classified_df = classify_urls(pages, recipe.URL_RULES, model)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "accept_probability"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    docs = _load_texts(spark, sf_dir)
    groups = near_duplicate_groups(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write packed token files, and read back each document's offset, length and checksum."""
    path = temporary_path(spark, "tokens")
    tokenizer = tokenizer_path(recipe.TOKENIZER)
    write_token_files(
        _load_texts(spark, sf_dir), path, tokenizer, recipe.END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _ids_crc32("token_ids").alias("ids_crc32"),
    )


def _load_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "documents").select("doc_id", "text")


def _total_span_bytes(spans_column: str) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        spans_column, zero, lambda acc, span: acc + span["end"] - span["start"]
    )


def _ids_sha256(ids_column: str) -> Column:
    @arrow_udf("string")
    def compute_digest(batch: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(b).hexdigest() for b in _serialize_ids(batch)], pa.string()
        )

    return compute_digest(ids_column)


def _ids_crc32(ids_column: str) -> Column:
    @arrow_udf("bigint")
    def compute_checksum(batch: pa.Array) -> pa.Array:
        return pa.array(map(zlib.crc32, _serialize_ids(batch)), pa.int64())

    return compute_checksum(ids_column)


def _serialize_ids(id_lists: pa.Array) -> Iterator[bytes]:
    """Serialize each list of ids as little-endian unsigned 32-bit integers."""
    return (ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists)
