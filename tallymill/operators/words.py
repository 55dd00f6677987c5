"""Line and word count aggregations.

The input is a DataFrame with the text in `line`. Every count uses map-side partial aggregation,
so even a very frequent word is shuffled only once per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    struct,
    zeroifnull,
)

from tallymill.functions.text import words
from tallymill.operators.ranking import rank_all, top_k, top_k_per_group
from tallymill.operators.skew import lookup_join
from tallymill.sources.scratch import checkpoint

# Default keywords and top/bottom list size for the word report.
KEYWORDS = (
    "Shakespeare",
    "When",
    "Lord",
    "Library",
    "GUTENBERG",
    "WILLIAM",
    "COLLEGE",
    "WORLD",
)
DEFAULT_TOP_K = 15


def line_count(lines: DataFrame) -> DataFrame:
    """Return the line count as a single row ('Line', n), or no rows if the input is empty."""
    counts = lines.agg(count("*").alias("n")).filter(col("n") > 0)
    return counts.select(lit("Line").alias("name"), "n")


def explode_words(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode lines into one row per `word` occurrence, retaining `keep_cols`."""
    return lines.select(*keep_cols, explode(words("line")).alias("word"))


def explode_words_with_position(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode lines like `explode_words`, adding each word's 1-based `position` in its line."""
    exploded = lines.select(
        *keep_cols, posexplode(words("line")).alias("index", "word")
    )
    return exploded.select(*keep_cols, (col("index") + 1).alias("position"), "word")


def word_counts(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count the occurrences `n` of each word within each group."""
    return (
        explode_words(lines, *group_cols)
        .groupBy(*group_cols, "word")
        .agg(count("*").alias("n"))
    )


def keyword_counts(lines: DataFrame, keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """Count the keywords found in the text. Other words are filtered out before the shuffle."""
    return word_counts(lines).filter(col("word").isin(*keywords))


def most_frequent(counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the `k` most frequent words from `word_counts`, breaking ties by code point order."""
    return top_k(counts, k, [desc("n"), "word"])


def least_frequent(counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the `k` least frequent words from `word_counts`, breaking ties by code point order."""
    return top_k(counts, k, ["n", "word"])


def ranked_vocabulary(lines: DataFrame) -> DataFrame:
    """Return every word with its count and its `rank` by descending frequency."""
    return rank_all(word_counts(lines), [desc("n"), "word"])


def word_report(
    lines: DataFrame, keywords: Sequence[str] = KEYWORDS, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Build the 'keyword', 'top' and 'bottom' sections (section, word, n, rank) in one scan."""
    counts = checkpoint(word_counts(lines))
    keyword_matches = counts.filter(col("word").isin(*keywords)).withColumn(
        "rank", lit(None).cast("int")
    )

    def build_section(name: str, df: DataFrame) -> DataFrame:
        return df.select(lit(name).alias("section"), "word", "n", "rank")

    return (
        build_section("keyword", keyword_matches)
        .union(build_section("top", most_frequent(counts, k)))
        .union(build_section("bottom", least_frequent(counts, k)))
    )


def top_words_per_group(
    lines: DataFrame, group_col: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each group's `k` most frequent words and their `share` of its total word count."""
    counts = word_counts(lines, group_col)
    totals = counts.groupBy(col(group_col).alias("group")).agg(
        F.sum("n").alias("total")
    )
    top_words = top_k_per_group(counts, k, [group_col], [desc("n"), "word"])
    return top_words.join(totals, col(group_col).eqNullSafe(col("group"))).select(
        group_col, "rank", "word", "n", (col("n") / col("total")).alias("share")
    )


def watch_list_counts(lines: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Count occurrences, lines and files for each matched watch list entry (list_name, word)."""
    entries = watch_lists.select("list_name", "word").distinct()
    # Explode each line's words followed by its distinct words. Counting the distinct part gives
    # the number of lines containing each word without shuffling line ids.
    tokens = lines.select("file_id", words("line").alias("words")).select(
        "file_id",
        size("words").alias("n_words"),
        posexplode(concat("words", array_distinct("words"))).alias("index", "word"),
    )
    is_occurrence = col("index") < col("n_words")
    watch_words = entries.select("word").distinct()
    n_watch_words, max_word_bytes = watch_words.agg(
        count("*"), F.max(octet_length("word"))
    ).first()
    per_file = (
        lookup_join(
            tokens,
            watch_words,
            "word",
            "left_semi",
            64 + (max_word_bytes or 0),
            n_watch_words,
        )
        .groupBy("word", "file_id")
        .agg(
            count_if(is_occurrence).alias("n"),
            count_if(~is_occurrence).alias("n_lines"),
        )
    )
    per_word = per_file.groupBy("word").agg(
        F.sum("n").alias("n"),
        F.sum("n_lines").alias("n_lines"),
        count("*").alias("n_files"),
    )
    return entries.join(per_word, "word").select(
        "list_name", "word", "n", "n_lines", "n_files"
    )


def file_statistics(lines: DataFrame) -> DataFrame:
    """Compute each file's line, word and vocabulary counts and most frequent word in one scan."""
    exploded = lines.select(
        "file_id",
        (col("line") == "").alias("is_empty"),
        posexplode_outer(words("line")).alias("index", "word"),
    )
    # Count each line once: on its first word, or on the null row emitted if it has no words.
    per_word = exploded.groupBy("file_id", "word").agg(
        count("word").alias("n"),
        count_if(zeroifnull("index") == 0).alias("n_lines"),
        count_if("is_empty").alias("n_empty"),
    )
    return per_word.groupBy("file_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_empty").alias("n_empty"),
        F.sum("n").alias("n_words"),
        count("word").alias("n_distinct"),
        count_if(col("n") == 1).alias("n_once"),
        F.min(struct(-col("n"), "word"))["word"].alias("top_word"),
    )
