"""Front coding and longest common prefix (LCP) aware merging of sorted runs of byte strings.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting", 2020.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

# (LCP length with the previous key, key, value)
Entry = tuple[int, bytes, bytes]

_LENGTH = np.dtype("<u4")


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, assuming their first `known` bytes are equal."""
    end = min(len(a), len(b))
    for stop in (min(known + 16, end), end):
        difference = int.from_bytes(a[known:stop], "big") ^ int.from_bytes(
            b[known:stop], "big"
        )
        if difference:
            return stop - (difference.bit_length() + 7) // 8
        known = stop
    return end


def encode_run(pairs: Iterable[tuple[bytes, bytes]]) -> bytes:
    """Serialize sorted (key, value) pairs with front-coded keys and Zstandard compression."""
    lengths, parts, prev_key = [], [], b""
    for key, value in pairs:
        lcp = common_prefix(prev_key, key)
        lengths += lcp, len(key) - lcp, len(value)
        parts += key[lcp:], value
        prev_key = key
    header = np.array([len(lengths), *lengths], _LENGTH).tobytes()
    return zstandard.compress(b"".join([header, *parts]), level=3)


def decode_run(run: bytes) -> Iterator[Entry]:
    """Yield the entries of a run serialized by `encode_run`."""
    data = zstandard.decompress(run)
    n_lengths = int(np.frombuffer(data, _LENGTH, 1)[0])
    lengths = iter(np.frombuffer(data, _LENGTH, n_lengths, _LENGTH.itemsize).tolist())
    offset = (n_lengths + 1) * _LENGTH.itemsize
    key = b""
    for lcp, suffix_length, value_length in zip(lengths, lengths, lengths, strict=True):
        value_offset = offset + suffix_length
        key = key[:lcp] + data[offset:value_offset]
        offset = value_offset + value_length
        yield lcp, key, data[value_offset:offset]


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs using an LCP-aware loser tree, which never rescans a known prefix.

    Each node stores the loser of its comparison and the loser's LCP with the winner. Along the
    path of the last emitted key, all of these LCPs are relative to that key. The candidate with
    the longer LCP is therefore the smaller one, and bytes are compared only on a tie, starting
    after the common prefix.
    """
    n_runs = len(runs)
    if not n_runs:
        return
    # An exhausted run has a negative LCP, so it loses every comparison.
    sentinel = (-1, b"", b"")
    keys, values = [b""] * n_runs, [b""] * n_runs
    losers: list[int | None] = [None] * n_runs
    lcps = [0] * n_runs

    def advance(run: int) -> tuple[int, int]:
        """Propagate the next key of `run` towards the root; return the winning run and its LCP."""
        lcp, keys[run], values[run] = next(runs[run], sentinel)
        node = (n_runs + run) >> 1
        while node:
            other_run, other_lcp = losers[node], lcps[node]
            if other_run is None:
                losers[node], lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], lcps[node] = run, lcp
                run, lcp = other_run, other_lcp
            elif other_lcp == lcp >= 0:
                key, other_key = keys[run], keys[other_run]
                lcps[node] = end = common_prefix(key, other_key, lcp)
                if other_key[end : end + 1] < key[end : end + 1]:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    # Build the tree. Keys stop at the first empty node, so only the last call returns the winner.
    for run in range(n_runs):
        winner, lcp = advance(run)
    while lcp >= 0:
        yield lcp, keys[winner], values[winner]
        winner, lcp = advance(winner)
