"""Exact detection of all long repeated substrings in a corpus by distributed suffix merge sort.

1. Sampled splitters range-partition the suffixes into ranges of bounded size.
2. Each task sorts the suffixes of its texts (see `suffixes`) into runs, splits each run by range,
   and shuffles the front-coded parts.
3. Each range merges its runs with a loser tree (see `string_merge`). This produces its slice of
   the sparse suffix array, where the longest common prefixes (LCPs) of neighbours identify repeats.

With very many ranges, a run would fragment into parts of only one or two suffixes. In that case the
shuffle has multiple levels: parts first go to a task in the target block of ranges, which merges
them and splits the result more finely (Kurpicz, Mehnert, Sanders and Schimek, "Scalable Distributed
String Sorting", 2024).

Matching compares bytes, never fingerprints. The sample affects only how the work is partitioned.
"""

import math
import struct
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain, islice, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.functions.names import unique_column_name
from tallymill.functions.sampling import in_sample
from tallymill.limits import get_max_broadcast_bytes
from tallymill.llm.string_merge import (
    Entry,
    common_prefix,
    decode_run,
    encode_run,
    merge_runs,
)
from tallymill.llm.suffixes import WORD_BYTES, SuffixSampler
from tallymill.llm.texts import as_bytes, document_key, limit_arrow_batch_size, utf8
from tallymill.sources.scratch import checkpoint

SPANS = "array<struct<start: bigint, end: bigint>>"

_RUN_PARTS_SCHEMA = "range int, run binary, spans binary"
_SAMPLES_PER_RANGE = 256
# Length of each sampled passage, as a multiple of the window size.
_PASSAGE_WINDOWS = 4
# Python memory overhead per suffix, in bytes.
_SUFFIX_OVERHEAD = 250
_SPAN_BATCH_SIZE = 1 << 16
# Struct formats for a document key followed by an offset or a span. A span is flagged as short if
# its repeats meet only the word threshold.
_LOCATION_FORMAT = "<qqI"
_LOCATION_BYTES = struct.calcsize(_LOCATION_FORMAT)
_SPAN_FORMAT = "<qqqqq"
_SPAN_FIELDS = ["id", "text", "short", "start", "end"]


def with_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    task_bytes: int = 64 * 1024 * 1024,
    fan_out: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int | None = None,
) -> DataFrame:
    """Add a `repeats` column with the maximal repeated byte spans [start, end) of each text.

    A byte is repeated if it is in a substring of `min_bytes` UTF-8 bytes that also occurs at any
    other position, in the same text or another. Every occurrence is reported, and none crosses a
    text boundary. Null, empty and short texts have no spans. Each row is a separate document even
    if its id is null or duplicated, so a duplicate row is one long repeat. Empty input returns no
    rows, and an existing `repeats` column is replaced. A task buffers about `task_bytes` of
    suffixes at a time, regardless of text length, and splits a run into at most `fan_out` parts.

    If `min_words` is set, the same sort also adds or replaces `passages`: the byte spans of maximal
    word sequences covered by repeated substrings of `min_words` words or `min_bytes` bytes. A
    partially covered word counts as one of the substring's words.
    """
    if fan_out < 2:
        raise ValueError("the fan-out must be at least 2")
    limit_arrow_batch_size(docs.sparkSession)
    key = document_key(id_column, text_column)
    texts = docs.select(key.alias("key"), utf8(text_column).alias("text"))
    sampler, splitters = plan_range_partitions(
        texts, SuffixSampler(min_bytes, words=min_words), task_bytes
    )
    n_ranges = len(splitters) + 1
    first_level, *later_levels = (
        _ShuffleLevel(splitters, width) for width in block_widths(n_ranges, fan_out)
    )

    # Sort the input so that a retried task deterministically produces the same runs.
    runs = texts.sortWithinPartitions("key.id", "key.text")
    sort_step = partial(
        _sort_into_runs, sampler=sampler, level=first_level, run_bytes=task_bytes
    )
    for step in [
        sort_step,
        *(
            partial(_merge_and_split_runs, level=level, window=min_bytes)
            for level in later_levels
        ),
    ]:
        runs = runs.mapInArrow(step, _RUN_PARTS_SCHEMA).repartitionById(
            n_ranges, "range"
        )
    schema = ", ".join(f"{name} bigint" for name in _SPAN_FIELDS)
    spans = runs.mapInArrow(partial(_merge_range, sampler=sampler), schema)
    join_key = unique_column_name("key", docs)
    span = F.struct("start", "end")
    span_columns = {"repeats": when(col("short") == 0, span)}
    if min_words:
        span_columns["passages"] = span
    repeats = spans.groupBy(F.struct("id", "text").alias(join_key)).agg(
        *(
            _merge_overlapping_spans(sort_array(collect_set(expr))).alias(name)
            for name, expr in span_columns.items()
        )
    )
    annotated = (
        docs.drop(*span_columns)
        .join(repeats, key == col(join_key), "left")
        .withColumns(
            {name: coalesce(name, array().cast(SPANS)) for name in span_columns}
        )
        .drop(join_key)
    )
    if min_words:
        return annotated.withColumn(
            "passages", _expand_spans_to_words(text_column, "passages")
        )
    return annotated


def remove_spans_as_bytes(text: Column | str, spans: Column | str) -> Column:
    """Remove `spans` from a text and return the remaining UTF-8 bytes, concatenated."""

    @arrow_udf("binary")
    def remove_spans(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _segments_outside_spans(contents, span_lists)), pa.binary()
        )

    return remove_spans(utf8(text), spans)


def remove_spans_as_text(
    text: Column | str,
    spans: Column | str,
    should_remove: Callable[[bytes], bool] = bool,
) -> Column:
    """Like `remove_spans_as_bytes`, but return a string and drop partially removed characters.

    A span is kept if `should_remove` returns false for its bytes.
    """

    @arrow_udf("string")
    def remove_spans(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        texts = [
            "".join(segment.decode(errors="ignore") for segment in segments)
            for segments in _segments_outside_spans(contents, span_lists, should_remove)
        ]
        return pa.array(texts, pa.string())

    return remove_spans(utf8(text), spans)


def plan_range_partitions(
    texts: DataFrame, sampler: SuffixSampler, task_bytes: int
) -> tuple[SuffixSampler, list[bytes]]:
    """Sample (key, text) rows; return the sampler updated with skewed cores, and the splitters.

    Each splitter starts a range and is a core, so it never separates suffixes that must be
    compared. The splitter count is capped by the broadcast limit, and each level has at most as
    many skewed cores as there are ranges.
    """
    spark = texts.sparkSession
    text_bytes = texts.agg(zeroifnull(F.sum(length("text")))).first()[0]
    spacing = sampler.reach / 2 + 1
    n_suffixes = text_bytes / spacing
    n_needed = math.ceil(
        n_suffixes * (sampler.window + spacing + _SUFFIX_OVERHEAD) / task_bytes
    )
    # Very short words can inflate the number of suffixes, and thus splitters, by up to this factor.
    max_inflation = math.ceil(
        spacing / (spacing - (sampler.window - sampler.shortest) / 2)
    )
    n_ranges = max(
        min(
            n_needed,
            get_max_broadcast_bytes(spark) // (max_inflation * sampler.core_lengths[0]),
        ),
        spark.sparkContext.defaultParallelism,
    )
    fraction = _SAMPLES_PER_RANGE * n_ranges / max(n_suffixes, 1)
    passages = checkpoint(_sample_passages(texts, sampler.window, fraction))

    while True:
        cores = checkpoint(_distinct_suffixes(passages, sampler))
        counts = cores.groupBy("core").count().filter(col("count") > _SAMPLES_PER_RANGE)
        if not (skewed_cores := {bytes(row.core) for row in counts.collect()}):
            break
        sampler = replace(sampler, crowded=sampler.crowded | skewed_cores)

    is_splitter = monotonically_increasing_id() % _SAMPLES_PER_RANGE == 0
    splitter_rows = cores.select("core").orderBy("core").filter(is_splitter).collect()
    return sampler, sorted({bytes(row.core) for row in splitter_rows})[1:]


def block_widths(n_ranges: int, fan_out: int) -> list[int]:
    """Return ranges per block at each level, down to one, for the fewest equal fan-out levels."""
    n_levels = 1
    while fan_out**n_levels < n_ranges:
        n_levels += 1
    branching_factor = bisect_left(
        range(fan_out), n_ranges, key=lambda factor: factor**n_levels
    )
    return [branching_factor**level for level in reversed(range(n_levels))]


def _sample_passages(texts: DataFrame, window: int, fraction: float) -> DataFrame:
    """Sample passages (text) covering a `fraction` of all windows, regardless of text length."""
    step = _PASSAGE_WINDOWS * window
    starts = sequence(lit(0), greatest(length("text") - window, lit(0)), lit(step))
    sampled = F.filter(
        starts, lambda start: in_sample(xxhash64("key", start), fraction, seed=0)
    )
    passages = transform(
        sampled, lambda start: substring("text", start + 1, step + window - 1)
    )
    return texts.select(explode(passages).alias("text"))


def _distinct_suffixes(passages: DataFrame, sampler: SuffixSampler) -> DataFrame:
    """Return one row per suffix with its `core`, deduplicated the same way as in a run."""

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unique = {
                suffix[2:] for suffix in sampler.suffixes(as_bytes(batch["text"]))
            }
            if rows := [
                (key[: sampler.core_length(key)], key, context)
                for key, context in unique
            ]:
                columns = [
                    pa.array(column, pa.binary()) for column in zip(*rows, strict=True)
                ]
                yield pa.record_batch(columns, ["core", "key", "context"])

    suffixes = passages.mapInArrow(
        extract_suffixes, "core binary, key binary, context binary"
    )
    return suffixes.select(
        "core", xxhash64("key", "context").alias("content")
    ).distinct()


@dataclass
class _SortedRun:
    """A buffer of distinct (key, context) suffixes, their locations, and confirmed repeat spans."""

    window: int
    places: dict[tuple[bytes, bytes], bytes] = field(default_factory=dict)
    settled: set[bytes] = field(default_factory=set)
    size: int = 0

    def add(self, key: bytes, context: bytes, location: bytes) -> None:
        """Add a suffix. If its key and context already exist, mark both copies as fully repeated.

        Only one copy is shuffled, so heavily duplicated text does not skew any range.
        """
        self.size += _SUFFIX_OVERHEAD
        if (existing := self.places.get((key, context))) is None:
            self.places[key, context] = location
            self.size += len(key) + len(context)
        else:
            before, after = len(context), len(key) - 1
            is_short = before + after < self.window
            self.settled.update(
                _pack_span(loc, is_short, before, after) for loc in (existing, location)
            )


@dataclass(frozen=True)
class _ShuffleLevel:
    """A shuffle that routes each suffix to the block of `width` ranges holding its target range."""

    splitters: Sequence[bytes]
    width: int

    def parts(
        self, run: _SortedRun, suffixes: list[tuple[bytes, bytes]], lane: int
    ) -> pa.RecordBatch:
        """Split a run into `_RUN_PARTS_SCHEMA` rows, given its `suffixes` in sorted order.

        `lane` selects a task within each block. Confirmed spans are spread evenly across the parts.
        """
        splitters = self.splitters
        width = self.width
        n_ranges = len(self.splitters) + 1
        min_range, max_range = (
            bisect_right(splitters, suffixes[i][0]) for i in (0, -1)
        )
        blocks = range(min_range - min_range % width, max_range + 1, width)
        bounds = (
            bisect_left(suffixes, (splitters[block - 1],)) for block in blocks[1:]
        )
        parts = {
            block
            + lane
            % min(width, n_ranges - block): encode_run(
                (key, run.places[key, context] + context)
                for key, context in suffixes[lo:hi]
            )
            for block, (lo, hi) in zip(
                blocks, pairwise([0, *bounds, len(suffixes)]), strict=True
            )
            if lo < hi
        }
        spans = _compact_spans(run.settled)
        span_chunks = [spans[i :: len(parts)].tobytes() for i in range(len(parts))]
        return pa.record_batch(
            {
                "range": pa.array(list(parts), pa.int32()),
                "run": pa.array(list(parts.values()), pa.binary()),
                "spans": pa.array(span_chunks, pa.binary()),
            }
        )


def _sort_into_runs(
    batches: Iterator[pa.RecordBatch],
    sampler: SuffixSampler,
    level: _ShuffleLevel,
    run_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Convert (key, text) rows into sorted runs, partitioned for the first shuffle level."""

    def sort_and_split(run: _SortedRun) -> pa.RecordBatch:
        suffixes = sorted(run.places)
        return level.parts(run, suffixes, lane=zlib.crc32(run.places[suffixes[0]]))

    run = _SortedRun(sampler.window)
    for batch in batches:
        doc_keys = [(key["id"], key["text"]) for key in batch["key"].to_pylist()]
        for text_idx, start, key, context in sampler.suffixes(as_bytes(batch["text"])):
            run.add(
                key, context, struct.pack(_LOCATION_FORMAT, *doc_keys[text_idx], start)
            )
            if run.size >= run_bytes:
                yield sort_and_split(run)
                run = _SortedRun(sampler.window)
    if run.places:
        yield sort_and_split(run)


def _merge_and_split_runs(
    batches: Iterator[pa.RecordBatch], level: _ShuffleLevel, window: int
) -> Iterator[pa.RecordBatch]:
    """Merge a task's input parts into a single run and partition it for the next shuffle level."""
    run, input_parts = _SortedRun(window), []
    for batch in batches:
        input_parts += as_bytes(batch["run"])
        run.settled.update(as_bytes(batch["spans"]))
    # Shuffle order is nondeterministic; sort so a retry keeps the same copy of duplicate suffixes.
    for _, key, value in merge_runs([decode_run(part) for part in sorted(input_parts)]):
        run.add(key, value[_LOCATION_BYTES:], value[:_LOCATION_BYTES])
    if run.places:
        yield level.parts(run, list(run.places), lane=TaskContext.get().partitionId())


def _merge_range(
    batches: Iterator[pa.RecordBatch], sampler: SuffixSampler
) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one range and yield its repeated spans as rows of `_SPAN_FIELDS`."""

    def to_record_batch(packed: Iterable[bytes]) -> pa.RecordBatch:
        return pa.record_batch(list(_unpack_spans(packed).T), _SPAN_FIELDS)

    runs = []
    for batch in batches:
        runs += map(decode_run, as_bytes(batch["run"]))
        yield to_record_batch(as_bytes(batch["spans"]))
    spans = _repeated_spans(merge_runs(runs), sampler)
    while span_batch := list(islice(spans, _SPAN_BATCH_SIZE)):
        yield to_record_batch(span_batch)


@dataclass
class _Suffix:
    """A suffix with a shared core: its location, reversed context and known repeat extents."""

    place: bytes
    backward: bytes
    extents: dict[bool, tuple[int, int]] = field(default_factory=dict)

    def extend(self, is_short: bool, before: int, after: int) -> None:
        """Record a repeat. Short ones are tracked separately, as two do not make a long one."""
        current = self.extents.get(is_short, (0, 0))
        self.extents[is_short] = max(current[0], before), max(current[1], after)


def _repeated_spans(
    entries: Iterable[Entry], sampler: SuffixSampler
) -> Iterator[bytes]:
    """Yield the packed spans covered by the repeated windows of each suffix in a sorted stream.

    Groups of adjacent suffixes with the same core are merged in descending LCP order, which is a
    bottom-up traversal of their suffix tree. The stack holds the open groups, each paired with its
    LCP with the group below it.
    """
    stack: list[tuple[int, list[_Suffix]]] = []
    prev_key = prev_value = b""

    def make_group(value: bytes) -> list[_Suffix]:
        return [_Suffix(value[:_LOCATION_BYTES], value[_LOCATION_BYTES:][::-1])]

    for lcp, key, value in chain(entries, [(0, b"\0", b"")]):
        while len(stack) > 1 and stack[-1][0] >= lcp:
            (depth, upper), (lower_depth, lower) = stack.pop(), stack.pop()
            stack.append(
                (
                    lower_depth,
                    _merge_suffix_groups(lower, upper, prev_key[:depth], sampler),
                )
            )
        if lcp >= sampler.core_length(key):
            stack = stack or [(0, make_group(prev_value))]
            stack.append((lcp, make_group(value)))
        elif stack:
            for suffix in stack.pop()[1]:
                yield from (
                    _pack_span(suffix.place, is_short, *extent)
                    for is_short, extent in suffix.extents.items()
                )
        prev_key, prev_value = key, value


def _merge_suffix_groups(
    left: list[_Suffix], right: list[_Suffix], prefix: bytes, sampler: SuffixSampler
) -> list[_Suffix]:
    """Merge two suffix groups, sorted by `backward`, whose sort keys all start with `prefix`.

    In that order a context's longest match is with a neighbour, and `prefix` only shrinks from one
    merge to the next. A repeat can therefore grow only when a suffix gets a new neighbour.
    """
    min_bytes, min_words = sampler.thresholds(prefix[0])
    after = len(prefix) - 1
    smaller, larger = sorted([left, right], key=len)
    for suffix in smaller:
        insert_idx = bisect_left(larger, suffix.backward, key=attrgetter("backward"))
        for neighbour in larger[max(insert_idx - 1, 0) : insert_idx + 1]:
            before = common_prefix(suffix.backward, neighbour.backward)
            common = suffix.backward[:before][::-1] + prefix[1:]
            is_short = len(common) < min_bytes
            if not is_short or (
                len(common) >= min_words and len(common.split()) >= min_words
            ):
                for occurrence in (suffix, neighbour):
                    occurrence.extend(is_short, before, after)
        larger.insert(insert_idx, suffix)
    return larger


def _pack_span(location: bytes, is_short: bool, before: int, after: int) -> bytes:
    *doc_key, start = struct.unpack(_LOCATION_FORMAT, location)
    return struct.pack(_SPAN_FORMAT, *doc_key, is_short, start - before, start + after)


def _unpack_spans(spans: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(spans), "<i8").reshape(-1, len(_SPAN_FIELDS))


def _compact_spans(packed: Iterable[bytes]) -> np.ndarray:
    """Merge packed spans into rows of `_SPAN_FIELDS`, as periodic text yields one span per byte."""
    spans = _unpack_spans(packed)
    spans = spans[np.lexsort(spans.T[::-1])]
    group_ids = np.cumsum(
        (spans[:, :3] != np.roll(spans[:, :3], 1, axis=0)).any(axis=1)
    )
    first_idx, ends = _merged_span_bounds(group_ids, spans[:, 3], spans[:, 4])
    spans[first_idx, 4] = ends
    return spans[first_idx]


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in a sorted array."""

    @arrow_udf(SPANS)
    def merge_spans(span_lists: pa.Array) -> pa.Array:
        starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
        row_idx = span_lists.value_parent_indices().to_numpy()
        first_idx, ends = _merged_span_bounds(row_idx, starts, ends)
        offsets = np.searchsorted(
            row_idx[first_idx], np.arange(len(span_lists) + 1)
        ).astype(np.int32)
        merged = pa.StructArray.from_arrays([starts[first_idx], ends], ["start", "end"])
        return pa.ListArray.from_arrays(offsets, merged)

    return merge_spans(spans)


def _merged_span_bounds(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Return each merged span's first index and end offset, for spans sorted by group and start."""
    # Texts are shorter than 2**32 bytes, so this gives each group a disjoint offset range.
    base = group_ids.astype(np.int64) << 32
    running_max_end = np.maximum.accumulate(np.concatenate(([-1], base + ends)))
    first_idx = np.flatnonzero(base + starts > running_max_end[:-1])
    return [first_idx, np.maximum.reduceat(ends, first_idx)]


def _expand_spans_to_words(text: str, spans: str) -> Column:
    """Align a text's sorted `spans` to the maximal sequences of whole words that they overlap."""

    @arrow_udf(SPANS)
    def expand_spans(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_word_aligned_spans, as_bytes(contents), span_lists.to_pylist()),
            span_lists.type,
        )

    return expand_spans(utf8(when(F.size(spans) > 0, col(text))), spans)


def _word_aligned_spans(
    content: bytes, spans: list[dict[str, int]]
) -> list[dict[str, int]]:
    aligned, prev_end = [], 0
    for span in spans:
        if match := WORD_BYTES.search(
            content, max(span["start"], prev_end), span["end"]
        ):
            *gap, first_word = content[prev_end : match.end()].rsplit(maxsplit=1)
            if gap or not aligned:
                aligned.append({"start": match.end() - len(first_word)})
            last_pos = (
                match.start() + len(content[match.start() : span["end"]].rstrip()) - 1
            )
            aligned[-1]["end"] = prev_end = WORD_BYTES.match(content, last_pos).end()
    return aligned


def _segments_outside_spans(
    contents: pa.Array,
    span_lists: pa.Array,
    should_remove: Callable[[bytes], bool] = bool,
) -> Iterator[list[bytes]]:
    for content, candidates in zip(
        as_bytes(contents), span_lists.to_pylist(), strict=True
    ):
        spans = [
            span
            for span in candidates
            if should_remove(content[span["start"] : span["end"]])
        ]
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(content)]
        yield [content[start:end] for start, end in zip(starts, ends, strict=True)]
