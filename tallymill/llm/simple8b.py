"""Simple-8b encoding of token ids in independently decodable blocks.

The top four bits of a 64-bit word select how many values its other 60 bits hold (Anh and Moffat,
"Index compression using 64-bit words", 2010). Vocabularies put rare tokens last, and one large id
would force wide slots for its whole word. Ids at or above `ESCAPE` are therefore written as two
values: the escape marker, followed by the id's offset from it.
"""

import numpy as np

from tallymill.llm.texts import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
ESCAPE = 2**15 - 1
BLOCK_IDS = 1024

_PAYLOAD_BITS = np.uint64(60)


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 ids, returning the words and the word count per block of `BLOCK_IDS` ids."""
    ids = ids.astype(np.uint32)
    escape_idx = np.flatnonzero(ids >= ESCAPE)
    overflow = ids[escape_idx] - ESCAPE
    # The second value skips over ESCAPE itself, so an escape marker always starts a pair.
    values = np.insert(
        np.minimum(ids, ESCAPE), escape_idx + 1, overflow + (overflow >= ESCAPE)
    )
    block_bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    block_bounds += np.searchsorted(escape_idx, block_bounds)

    starts, selectors = _choose_words(values, block_bounds)
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.unique(selectors):
        word_idx = np.flatnonzero(selectors == selector)
        offsets = starts[word_idx]
        packed = words[word_idx]
        for slot in range(COUNTS[selector] if WIDTHS[selector] else 0):
            packed |= values[offsets + slot].astype(np.uint64) << np.uint64(
                slot * WIDTHS[selector]
            )
        words[word_idx] = packed
    return words, np.diff(np.searchsorted(starts, block_bounds))


def decode(words: np.ndarray) -> np.ndarray:
    """Decode complete blocks of words into ids. Unpacking is vectorized per selector."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(np.array(COUNTS)[selectors])
    values = np.zeros(starts[-1], np.uint32)
    for selector in np.unique(selectors):
        word_idx = np.flatnonzero(selectors == selector)
        offsets = starts[word_idx]
        packed = words[word_idx]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector] if width else 0):
            values[offsets + slot] = (packed >> np.uint64(slot * width)) & np.uint64(
                2**width - 1
            )

    escape_idx = np.flatnonzero(values == ESCAPE)
    overflow = values[escape_idx + 1]
    values[escape_idx] += overflow - (overflow > ESCAPE)
    return np.delete(values, escape_idx + 1)


def _choose_words(
    values: np.ndarray, block_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and selector of each word under greedy packing.

    A word's start depends on the previous word, so the loop is vectorized across blocks.
    """
    counts = np.array(COUNTS)
    selectors = _densest_selectors(values)
    is_start = np.zeros(len(values), bool)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(positions):
        min_selectors = np.searchsorted(-counts, positions - ends)
        selectors[positions] = chosen = np.maximum(selectors[positions], min_selectors)
        is_start[positions] = True
        positions = positions + counts[chosen]
        positions, ends = positions[positions < ends], ends[positions < ends]
    starts = np.flatnonzero(is_start)
    return starts, selectors[starts]


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the densest selector whose slots fit the values starting there."""
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    rolling_max = values
    for selector in reversed(range(len(COUNTS) - 1)):
        step = COUNTS[selector] - COUNTS[selector + 1]
        rolling_max = np.maximum(rolling_max[:-step], rolling_max[step:])
        fits = rolling_max < 2 ** WIDTHS[selector]
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors
