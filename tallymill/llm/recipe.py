"""Default corpus preparation settings, shared by the named queries and the pipeline."""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.llm.mixing import Mix, mix_sources
from tallymill.llm.url_filter import ALLOW, BLOCK
from tallymill.sources.tables import collect_small, load_table

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_REPEAT_BYTES = 400
# A repeat below `MIN_REPEAT_BYTES` still counts as a copied passage if it exceeds this word count.
# The search for these only considers repeats of at least `PASSAGE_SEARCH_BYTES`.
MAX_REPEAT_WORDS = 50
PASSAGE_SEARCH_BYTES = MIN_REPEAT_BYTES // 2

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
MAX_SOURCES = 100_000

N_SHARDS = 24

QUANTIZATION_SCALE = 256
QUERY_ID_STEP = 50
N_MATCHES = 5

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def load_quality_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the `labels` table from `sf_dir` as (doc_id, good) rows."""
    labels = load_table(spark, sf_dir, "labels")
    return labels.select("doc_id", (col("quality") == 1).alias("good"))


def is_copied_passage(repeat: bytes) -> bool:
    """Return whether a repeated span of text is too long to be a common phrase."""
    return len(repeat) >= MIN_REPEAT_BYTES or len(repeat.split()) > MAX_REPEAT_WORDS


def build_default_mix(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mix:
    """Build a mix, cycling `SOURCE_WEIGHTS` over the sources sorted by code point, nulls last."""
    names = [
        name
        for (name,) in collect_small(docs.select(source_column).distinct(), MAX_SOURCES)
    ]
    names.sort(key=lambda name: (name is None, name))
    return mix_sources(
        docs,
        dict(zip(names, cycle(SOURCE_WEIGHTS))),
        MIX_SHARE,
        MAX_EPOCHS,
        id_column=id_column,
        text_column=text_column,
        source_column=source_column,
    )
