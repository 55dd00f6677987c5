"""Compile BPE merges into a deterministic finite automaton (DFA) with tokens as transitions.

The automaton accepts exactly the token sequences produced by applying the merges in order
(Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). Each word
therefore matches a single path, which is its encoding. The merge list is not needed after
compilation.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

START_STATE = 0


@dataclass(frozen=True)
class TokenAutomaton:
    """A DFA transition table with one row per state and one column per token.

    All transitions (arcs) for a token share a target state. `inner_arcs` and `final_arcs` map
    word-internal and word-final substrings, respectively, to (token id, column, target state).
    Each row stores the boundaries of the column ranges where its state has no transition.
    """

    inner_arcs: dict[str, tuple[int, int, int]]
    final_arcs: dict[str, tuple[int, int, int]]
    rows: list[array]
    longest_label: int

    def encode(self, word: str) -> list[int]:
        """Encode a word as token ids, trying the longest match first and backtracking as needed.

        No two paths reach the same offset in a word, so backtracking visits each offset at most
        once and the running time is linear in the word length.
        """
        inner_arcs = self.inner_arcs
        final_arcs = self.final_arcs
        rows = self.rows
        ids, stack = [], []
        length, state, start = len(word), START_STATE, 0
        end = min(self.longest_label, length)
        while start < length:
            if end == start:
                if not stack:
                    raise ValueError(f"the vocabulary cannot spell {word[:50]!r}")
                ids.pop()
                state, start, end = stack.pop()
                continue
            arc = (final_arcs if end == length else inner_arcs).get(word[start:end])
            if arc is None or bisect_right(rows[state], arc[1]) & 1:
                end -= 1
                continue
            ids.append(arc[0])
            stack.append((state, start, end - 1))
            state = arc[2]
            start = end
            end = min(end + self.longest_label, length)
        return ids


def compile_merges(
    vocabulary: Mapping[str, int],
    merges: Sequence[Sequence[str]],
    end_of_word_suffix: str = "",
) -> TokenAutomaton:
    """Build the DFA by applying each merge to a single-state automaton that accepts any character.

    A merge (left, right) adds a transition for the merged token parallel to every path left, right.
    It then redirects the transitions for left to a copy of their target state that has no
    transition for right. Later tokens inherit the transitions of their left part, so each token's
    column is placed next to those of its descendants and a merge removes one contiguous range.
    """
    merged_tokens = {left + right for left, right in merges}
    if len(merged_tokens) < len(merges):
        raise ValueError("two merges make the same token")
    widths = dict.fromkeys(vocabulary, 1)
    for left, right in reversed(merges):
        widths[left] += widths[left + right]

    # A token occupies the first column of its range; the rest are reserved for its descendants.
    ranges: dict[str, range] = {}
    n_columns = 0
    for token in (token for token in vocabulary if token not in merged_tokens):
        ranges[token] = range(n_columns, n_columns + widths[token])
        n_columns += widths[token]
    final_tokens = {token for token in ranges if token[1:] == end_of_word_suffix}
    start_row = array("I")
    targets = {
        token: start_row for token in ranges if len(token) == 1 or token in final_tokens
    }

    for left, right in merges:
        if left not in ranges or right not in ranges:
            raise ValueError(
                f"the merge {left!r} {right!r} comes before that of one of its parts"
            )
        token, excluded_columns = left + right, ranges[right]
        ranges[left], ranges[token] = (
            ranges[left][: -widths[token]],
            ranges[left][-widths[token] :],
        )
        if right in final_tokens:
            final_tokens.add(token)
        if {left, right} <= targets.keys() and not bisect_right(
            targets[left], excluded_columns.start
        ) & 1:
            targets[token] = targets[right]
            targets[left] = _drop_transitions(targets[left], excluded_columns)

    rows = {id(row): row for row in [start_row, *targets.values()]}
    states = {row_id: state for state, row_id in enumerate(rows)}
    arcs = {
        t: (vocabulary[t], ranges[t].start, states[id(row)])
        for t, row in targets.items()
    }
    final_arcs = {
        t.removesuffix(end_of_word_suffix): arc
        for t, arc in arcs.items()
        if t in final_tokens
    }
    inner_arcs = (
        {t: arc for t, arc in arcs.items() if t not in final_tokens}
        if end_of_word_suffix
        else arcs
    )
    longest_label = max(map(len, [*inner_arcs, *final_arcs]))
    return TokenAutomaton(inner_arcs, final_arcs, list(rows.values()), longest_label)


def _drop_transitions(row: array, columns: range) -> array:
    """Return a copy of `row` with the transitions in `columns` removed."""
    low = bisect_left(row, columns.start)
    high = bisect_right(row, columns.stop)
    boundaries = [columns.start] * (low % 2 == 0) + [columns.stop] * (high % 2 == 0)
    return row[:low] + array("I", boundaries) + row[high:]
