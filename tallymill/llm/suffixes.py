"""Minimizer sampling of a sparse set of suffixes that detects all repeats of a given length.

Every window of that length is assigned to the suffix starting at its minimizer: the position with
the smallest hash of eight bytes among the window's first `reach` + 1 positions. The minimizer
depends only on the window's content, so identical windows select suffixes at the same offset.
Adjacent windows usually select the same suffix, giving about two suffixes per `reach` bytes.

A suffix is truncated at the end of its last window, and its left `context` extends back to the
start of its first window. Two suffixes therefore share a window if and only if their common prefix
and the common suffix of their contexts add up to a window. All windows of a suffix contain its
first `window - reach` bytes, called its core, and suffixes with the same core must be compared in
the same task. If a core is skewed, each of its suffixes is replaced by two at the next level, which
has half the reach and therefore a longer core.

The same suffixes can also detect shorter repeats containing a given number of words. The minimizer
is then taken from the window's shortest prefix with that many words, so identical prefixes select
the same offset regardless of what follows. For skewed cores, these prefixes get separate levels,
whose reach and cores are measured in words.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tallymill.llm.texts import WORD, lengths_to_offsets

WORD_BYTES = re.compile(WORD.encode())

_HASHED_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# These bits of a hash store its position. The mask is fixed so all batches rank hashes identically.
_POSITION_MASK = np.uint64((1 << 32) - 1)
# Windows processed per batch, sized to fit in a CPU cache.
_WINDOW_BATCH_SIZE = 1 << 15


class _Windows(NamedTuple):
    """Window boundaries in a text, where window i is text[begins[i] : ends[i]]."""

    text: bytes
    begins: Sequence[int]
    ends: Sequence[int]


@dataclass(frozen=True)
class SuffixSampler:
    """Samples suffixes for `window`-byte windows, splitting those with skewed (`crowded`) cores.

    If `words` is set, the suffixes also cover shorter substrings with that many words. A suffix's
    sort key is its level, encoded as one byte, followed by its text.
    """

    window: int
    crowded: frozenset[bytes] = frozenset()
    words: int | None = None

    def __post_init__(self) -> None:
        if self.shortest < _HASHED_BYTES:
            raise ValueError(f"a repeat must be at least {_HASHED_BYTES} bytes long")

    @property
    def shortest(self) -> int:
        """The minimum length of a repeat, in bytes."""
        return (
            self.window if self.words is None else min(self.window, 2 * self.words - 1)
        )

    @property
    def reach(self) -> int:
        """The maximum start offset of a suffix within its window, at the first level."""
        return self.window - max(
            min(self.window // 8, self.shortest // 2), _HASHED_BYTES
        )

    @cached_property
    def core_lengths(self) -> list[int]:
        """The core length at each byte-based level, including the level byte."""
        levels = range(self.reach.bit_length() + 1)
        return [1 + self.window - (self.reach >> level) for level in levels]

    def core_length(self, key: bytes) -> int:
        """Return the length of the core at the start of a sort key."""
        lengths = self.core_lengths
        if key[0] < len(lengths):
            return lengths[key[0]]
        n_gaps = self.words - 1
        reach = n_gaps >> (key[0] - len(lengths) + 1)
        return len(key) - len(key[1:].split(maxsplit=n_gaps - reach)[-1]) + 1

    def thresholds(self, level: int) -> tuple[float, float]:
        """Return a level's (bytes, words) thresholds; a match that meets either one is a repeat.

        Only the first level uses both. At other levels, one location can have two suffixes that
        share less than a window in that level's unit but might still meet the other threshold.
        """
        if level >= len(self.core_lengths):
            return math.inf, self.words
        return self.window, self.words if self.words and level == 0 else math.inf

    def suffixes(
        self, texts: Sequence[bytes]
    ) -> Iterator[tuple[int, int, bytes, bytes]]:
        """Yield the sampled suffixes as (text index, start offset, sort key, context)."""
        window = self.window
        skewed_cores = self.crowded
        core_length = self.core_lengths[0]
        for text_idx, start, first, last in self._choices(texts):
            text = texts[text_idx]
            key = b"\0" + text[start : last + window]
            if key[:core_length] in skewed_cores:
                yield from (
                    (text_idx, *part)
                    for part in self._replace(text, start, first, last)
                )
            else:
                yield text_idx, start, key, text[first:start]

    def _replace(
        self, text: bytes, start: int, first: int, last: int
    ) -> Iterator[tuple[int, bytes, bytes]]:
        """Yield deeper-level replacement suffixes for windows starting from `first` to `last`."""
        byte_windows = _Windows(
            text, range(len(text)), range(self.window, len(text) + 1)
        )
        yield from self._split(byte_windows, start, first, last, self.reach >> 1, 1)
        if self.words:
            # A minimal word window includes just one byte each of its first and last words.
            words = list(WORD_BYTES.finditer(text, first, last + self.window))
            begins = [word.end() - 1 for word in words]
            word_windows = _Windows(
                text, begins, [word.start() + 1 for word in words[self.words - 1 :]]
            )
            start_idx = bisect_left(begins, start)
            last_idx = bisect_right(begins, last) - 1
            reach = (self.words - 1) >> 1
            level = len(self.core_lengths)
            yield from self._split(word_windows, start_idx, 0, last_idx, reach, level)

    def _split(
        self,
        windows: _Windows,
        start: int,
        first: int,
        last: int,
        reach: int,
        level: int,
    ) -> Iterator[tuple[int, bytes, bytes]]:
        """Split windows `first` to `last` between their suffix and one that starts earlier."""
        text, begins, ends = windows
        earlier = start - reach - 1
        last = min(last, len(ends) - 1)
        halves = [
            (start, max(first, earlier + 1), last),
            (earlier, first, min(last, earlier)),
        ]
        for start_idx, lo, hi in halves:
            if lo <= hi:
                key = bytes([level]) + text[begins[start_idx] : ends[hi]]
                if key[: self.core_length(key)] in self.crowded:
                    yield from self._split(
                        windows, start_idx, lo, hi, reach >> 1, level + 1
                    )
                else:
                    yield begins[start_idx], key, text[begins[lo] : begins[start_idx]]

    def _choices(self, texts: Sequence[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, suffix start, first window, last window) for each minimizer."""
        data = b"".join([*texts, b" " * self.window])
        offsets = lengths_to_offsets([len(text) for text in texts])
        begin = 0
        n_windows = int(offsets[-1]) - self.shortest + 1
        while begin < n_windows:
            end = min(begin + _WINDOW_BATCH_SIZE + self.window, n_windows)
            lengths = self._lengths(data, begin, end)
            ends = np.arange(begin, end) + lengths
            minimizers = _minimizer_positions(
                data, begin, end, lengths - self.window + self.reach
            )
            change_points = (
                begin + 1 + np.flatnonzero(minimizers[1:] != minimizers[:-1])
            )
            # Windows that span two texts fall between these boundaries and are dropped.
            starts = offsets[slice(*np.searchsorted(offsets, [begin, ends[-1]]))]
            text_bounds = [
                starts[starts < end],
                begin + np.searchsorted(ends, starts, "right"),
            ]
            splits = np.unique(
                np.concatenate([[begin, end], change_points, *text_bounds])
            )
            # The next batch may also select the last suffix, so defer it to avoid a duplicate.
            splits = splits if end == n_windows else splits[:-1]
            first, last = splits[:-1], splits[1:] - 1
            text_idx = np.searchsorted(offsets, first, "right") - 1
            pos = (
                np.stack([begin + minimizers[first - begin], first, last])
                - offsets[text_idx]
            )
            in_bounds = ends[last - begin] <= offsets[text_idx + 1]
            yield from zip(
                text_idx[in_bounds].tolist(), *pos[:, in_bounds].tolist(), strict=True
            )
            begin = int(splits[-1])

    def _lengths(self, data: bytes, begin: int, end: int) -> np.ndarray | int:
        """Return the prefix length that determines the minimizer of each window in [begin, end)."""
        if self.words is None:
            return self.window
        content = np.frombuffer(data, np.uint8, end - begin + self.window, begin)
        in_word = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
        is_word_start = np.concatenate(([False], in_word[1:] & ~in_word[:-1]))
        starts = np.concatenate(
            [np.flatnonzero(is_word_start), np.full(self.words, len(content))]
        )
        last_word_idx = (
            (np.cumsum(is_word_start) - in_word)[: end - begin] + self.words - 1
        )
        return np.minimum(
            starts[last_word_idx] + 1 - np.arange(end - begin), self.window
        )


def _minimizer_positions(
    data: bytes, begin: int, end: int, reach: np.ndarray | int
) -> np.ndarray:
    """For each p in [begin, end), locate the leftmost minimum hash in [p, p + reach].

    `reach` is a scalar or one value per position. Returned positions are relative to `begin`.
    """
    min_width = int(np.min(reach)) + 1
    max_width = int(np.max(reach)) + 1
    n_hashes = end - begin + max_width - 1
    rolling_min = (
        np.ndarray(n_hashes, "<u8", data, begin, strides=(1,)) * _HASH_MULTIPLIER
    )
    rolling_min &= ~_POSITION_MASK
    rolling_min |= np.arange(n_hashes, dtype=np.uint64)
    width = 1
    while width < min_width:
        step = min(width, min_width - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    minimizers = rolling_min[: end - begin].copy()
    while width < max_width:
        idx = np.flatnonzero((width <= reach) & (reach < 2 * width))
        minimizers[idx] = np.minimum(
            rolling_min[idx], rolling_min[idx + reach[idx] + 1 - width]
        )
        rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
        width *= 2
    return (minimizers & _POSITION_MASK).view(np.int64)
