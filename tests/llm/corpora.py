"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.sources.tables import create_small_df

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "su",
    "ta",
    "ri",
    "é",
    "ön",
    "the",
    "ing",
    "ba",
    "do",
    "vu",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "a\u00a0b\u2003c\x1fd\x85e \x00 f",
    "ΣΟΦΟΣ İstanbul ǅ ẞ e\u0301 \u0301x ﬁ 한국어 日本語 👩\u200d👩\u200d👧 ①²٣",
    "it's 'LL <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> a</w> 12.5% #*$&|<>",
    "same line\nsame line\n\n \n \nsame line \r\nsame line",
    "a" * 3000,
    "to be " * 700,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text in which a few words are frequent and most are rare."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs quoting, with the sentinel value 'mine'."""
    return df.withColumns({name: lit("mine") for name in (*names, "a.b")})


def assert_columns_unchanged(df: DataFrame, *names: str) -> None:
    actual = df.select(*(f"`{name}`" for name in (*names, "a.b"))).distinct().collect()
    assert [set(row) for row in actual] == [{"mine"}]
