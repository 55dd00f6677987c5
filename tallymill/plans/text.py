"""Queries on free text: lines, words and vocabularies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from tallymill.functions.dates import utc_date
from tallymill.functions.text import tokens
from tallymill.jobs import text as jobs
from tallymill.operators import sketches, words
from tallymill.operators.skew import ensure_min_partitions
from tallymill.plans.inputs import WORDS_SQL, stage_feed_files
from tallymill.sources.deliveries import split_by_time
from tallymill.sources.scratch import run_folder
from tallymill.sources.tables import load_table


def _load_prose(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "prose_lines")


def line_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the stored prose lines, labelling the result 'Line'."""
    return words.line_count(_load_prose(spark, sf_dir))


def line_count_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the lines in the prose files and return the job's written output."""
    input_path = stage_feed_files(spark, sf_dir, "prose_lines")
    return jobs.count_lines(spark, input_path, run_folder(spark, "line_count"))


LINE_COUNT_SQL = (
    "SELECT 'Line' AS name, count(*) AS n FROM prose_lines HAVING count(*) > 0"
)


def tokenize_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each line on runs of non-word characters, keeping leading and trailing empty tokens."""
    return _load_prose(spark, sf_dir).select(
        "line_id", explode(tokens("line")).alias("token")
    )


TOKENS_SQL = r"""
SELECT line_id, unnest(regexp_split_to_array(line, '[^\p{L}\p{N}_]+')) AS token FROM prose_lines
"""


def filter_non_empty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the non-empty tokens."""
    return tokenize_words(spark, sf_dir).filter(col("token") != "")


NON_EMPTY_TOKENS_SQL = f"SELECT line_id, word AS token FROM ({WORDS_SQL})"


def word_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each word occurrence with its line ID and position in the line."""
    return words.explode_words_with_position(_load_prose(spark, sf_dir), "line_id")


WORD_POSITIONS_SQL = f"SELECT line_id, position, word FROM ({WORDS_SQL})"


def filter_in_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each keyword occurrence with its line ID and position in the line."""
    return word_tokens(spark, sf_dir).filter(col("word").isin(*words.KEYWORDS))


KEYWORD_POSITIONS_SQL = f"{WORD_POSITIONS_SQL} WHERE word IN {words.KEYWORDS}"


def word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the occurrences of each word."""
    return words.word_counts(_load_prose(spark, sf_dir))


WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM ({WORDS_SQL}) GROUP BY word"


def keyword_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the occurrences of each keyword."""
    return words.keyword_counts(_load_prose(spark, sf_dir))


KEYWORD_COUNTS_SQL = f"SELECT * FROM ({WORD_COUNTS_SQL}) WHERE word IN {words.KEYWORDS}"


def top_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 15 most frequent words."""
    return words.most_frequent(word_counts(spark, sf_dir))


TOP_WORDS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY n DESC, word)::INT AS rank
FROM ({WORD_COUNTS_SQL}) QUALIFY rank <= 15
"""


def bottom_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 15 least frequent words."""
    return words.least_frequent(word_counts(spark, sf_dir))


BOTTOM_WORDS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY n, word)::INT AS rank
FROM ({WORD_COUNTS_SQL}) QUALIFY rank <= 15
"""


def word_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the keyword counts and the most and least frequent words in the prose files."""
    return jobs.report_words(spark, stage_feed_files(spark, sf_dir, "prose_lines"))


WORD_REPORT_SQL = f"""
SELECT 'keyword' AS section, *, NULL::INT AS rank FROM ({KEYWORD_COUNTS_SQL})
UNION ALL SELECT 'top', * FROM ({TOP_WORDS_SQL})
UNION ALL SELECT 'bottom', * FROM ({BOTTOM_WORDS_SQL})
"""


def word_frequency_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the full vocabulary by frequency, export it as text and return it."""
    return jobs.export_word_frequencies(
        _load_prose(spark, sf_dir), run_folder(spark, "vocabulary")
    )


RANKED_VOCABULARY_SQL = f"""
SELECT *, row_number() OVER (ORDER BY n DESC, word) AS rank FROM ({WORD_COUNTS_SQL})
"""


def word_counts_incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge word counts incrementally in three batches and return the resulting table."""
    table_path = run_folder(spark, "word_table")
    for batch_id, batch_df in split_by_time(
        _load_prose(spark, sf_dir), "arrived_at", 3
    ).items():
        jobs.merge_word_counts(batch_df, table_path, batch_id)
    return jobs.get_word_counts_table(spark, table_path).read()


WORD_FIRST_LAST_SEEN_SQL = f"""
SELECT word, count(*) AS n, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM ({WORDS_SQL}) GROUP BY word
"""


def watch_word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count occurrences, distinct lines and distinct files for each word in each watch list."""
    return words.watch_list_counts(
        _load_prose(spark, sf_dir), load_table(spark, sf_dir, "watch_words")
    )


WATCH_WORD_COUNTS_SQL = f"""
SELECT list_name, word, count(*) AS n, count(DISTINCT line_id) AS n_lines,
       count(DISTINCT file_id) AS n_files
FROM ({WORDS_SQL}) JOIN (SELECT DISTINCT * FROM watch_words) USING (word)
GROUP BY list_name, word
"""


def file_text_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute line, word and vocabulary counts and the most frequent word per prose file."""
    return words.file_statistics(_load_prose(spark, sf_dir))


FILE_STATISTICS_SQL = f"""
WITH files AS (
    SELECT file_id, count(*) AS n_lines, count(*) FILTER (line = '') AS n_empty
    FROM prose_lines GROUP BY file_id
), counts AS (SELECT file_id, word, count(*) AS n FROM ({WORDS_SQL}) GROUP BY file_id, word)
SELECT file_id, n_lines, n_empty, coalesce(sum(n), 0)::BIGINT AS n_words,
       count(word) AS n_distinct, count(*) FILTER (n = 1) AS n_once,
       first(word ORDER BY n DESC, word) AS top_word
FROM files LEFT JOIN counts USING (file_id) GROUP BY file_id, n_lines, n_empty
"""


def top_words_by_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 15 most frequent words per document language, with their relative frequencies."""
    documents = load_table(spark, sf_dir, "documents").selectExpr(
        "lang", "text AS line"
    )
    return words.top_words_per_group(ensure_min_partitions(documents), "lang")


TOP_WORDS_BY_LANGUAGE_SQL = r"""
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word)::INT AS rank,
       word, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM (SELECT lang, unnest(regexp_extract_all(text, '[\p{L}\p{N}_]+')) AS word FROM documents)
GROUP BY lang, word QUALIFY rank <= 15
"""


def approx_vocabulary_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct words per arrival date and overall."""
    return sketches.vocabulary_size(
        _load_prose(spark, sf_dir), utc_date("arrived_at").cast("string")
    )


def approx_frequent_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the words that make up at least 0.1% of the text, using a fixed-size sketch."""
    return sketches.frequent_words(_load_prose(spark, sf_dir)).withColumnRenamed(
        "n", "approx_n"
    )


FREQUENT_WORDS_SQL = f"""
SELECT word, n AS approx_n, (sum(n) OVER ())::BIGINT AS n_words
FROM ({WORD_COUNTS_SQL}) QUALIFY n * 1000 >= n_words
"""
