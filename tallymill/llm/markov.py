"""Byte-level variable-order Markov models for short strings.

Each n-gram is packed into an integer using nine bits per symbol, with the last symbol in the low
bits. Symbols are nonzero, so n-grams of different lengths never collide. Shifting out the last
symbol gives the context.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import shiftright

from tallymill.llm.texts import as_bytes, index_ranges, lengths_to_offsets

MAX_ORDER = 6

_SYMBOL_BITS = 9
_START, _END, _FIRST_BYTE = 1, 2, 3
_N_OUTCOMES = 257


def longest_ngrams(strings: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-order n-grams and the number of n-grams per string.

    Each byte and each end-of-string marker produces one n-gram with `order` symbols of context.
    """
    byte_strings = as_bytes(strings)
    lengths = np.fromiter(map(len, byte_strings), np.int64, len(byte_strings))
    offsets = lengths_to_offsets(order + lengths + 1)
    starts = offsets[:-1] + order
    symbols = np.full(offsets[-1], _START, np.int64)
    data = np.frombuffer(b"".join(byte_strings), np.uint8)
    symbols[index_ranges(starts, lengths)] = data.astype(np.int64) + _FIRST_BYTE
    symbols[offsets[1:] - 1] = _END
    target_idx = index_ranges(starts, lengths + 1)
    shifted_symbols = (
        symbols[target_idx - lag] << (_SYMBOL_BITS * lag) for lag in range(order + 1)
    )
    return sum(shifted_symbols), lengths + 1


def count_ngrams(strings: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams with context lengths 0 through `order`, and their counts."""
    full_ngrams, counts = np.unique(
        longest_ngrams(strings, order)[0], return_counts=True
    )
    all_ngrams = np.concatenate(
        [_truncate_ngrams(full_ngrams, length) for length in range(order + 1)]
    )
    ngrams, inverse = np.unique(all_ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse, np.tile(counts, order + 1)).astype(np.int64)


@dataclass(frozen=True)
class MarkovModel:
    """N-gram counts, with the total count and number of distinct successors for each context.

    Predictions use Witten-Bell smoothing: the more distinct successors a context has, the more
    weight goes to the next shorter context. Unseen contexts back off to shorter ones, so the
    effective order varies by position.
    """

    order: int
    ngrams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    successors: np.ndarray

    @classmethod
    def from_counts(
        cls, ngrams: np.ndarray, counts: np.ndarray, order: int
    ) -> "MarkovModel":
        sort_idx = np.argsort(ngrams)
        contexts, inverse = np.unique(ngrams >> _SYMBOL_BITS, return_inverse=True)
        totals = np.bincount(inverse, counts)
        successors = np.bincount(inverse)
        return cls(
            order, ngrams[sort_idx], counts[sort_idx], contexts, totals, successors
        )

    def log_probabilities(self, full_ngrams: np.ndarray) -> np.ndarray:
        """Return the log-probability of the last symbol of each n-gram from `longest_ngrams`."""
        probabilities = np.full(len(full_ngrams), 1 / _N_OUTCOMES)
        for length in range(self.order + 1 if len(self.ngrams) else 0):
            ngrams = _truncate_ngrams(full_ngrams, length)
            ngram_idx, ngram_found = _search_sorted(self.ngrams, ngrams)
            context_idx, context_found = _search_sorted(
                self.contexts, ngrams >> _SYMBOL_BITS
            )
            successors = self.successors[context_idx]
            numerator = (
                ngram_found * self.counts[ngram_idx] + successors * probabilities
            )
            smoothed = numerator / (self.totals[context_idx] + successors)
            probabilities = np.where(context_found, smoothed, probabilities)
        return np.log(probabilities)


def ngram_mask(context_length: int) -> int:
    """Return the n-gram bitmask for `context_length`. All longer n-grams exceed this value."""
    return (1 << _SYMBOL_BITS * (context_length + 1)) - 1


def ngram_context(ngram: Column | str) -> Column:
    """Return the context of an n-gram by dropping its last symbol."""
    return shiftright(ngram, _SYMBOL_BITS)


def _truncate_ngrams(ngrams: np.ndarray, context_length: int) -> np.ndarray:
    return ngrams & ngram_mask(context_length)


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries
