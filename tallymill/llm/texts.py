"""Shared helpers for text operators: word splitting, document keys and Arrow batch size limits."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_count, struct, xxhash64

WORD = r"[^\x20\x09-\x0D]+"

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 1024 * 1024


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at `BATCH_BYTES`, unless a limit is already set.

    Processing a batch takes tens of times its size in memory. An oversized row gets its own batch.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, BATCH_BYTES)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def utf8(text: Column | str) -> Column:
    """Return the UTF-8 bytes of a text, treating null as empty."""
    return null_to_empty(text).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words in a text, delimited by ASCII whitespace."""
    return regexp_count(null_to_empty(text), lit(WORD)).cast("bigint")


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null 128-bit key that also distinguishes documents with duplicate ids."""
    return struct(xxhash64(id_column).alias("id"), xxhash64(text_column).alias("text"))


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    # The words of text i are codes[offsets[i] : offsets[i + 1]].
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def split_words(texts: pa.Array) -> Words:
    """Split a batch of non-null texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return Words(
        encoded.dictionary,
        codes[is_word],
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def index_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
