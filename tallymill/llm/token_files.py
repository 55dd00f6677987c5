"""Binary storage for a tokenized corpus: a Simple-8b token id stream ordered by document id.

Each file consists of little-endian 64-bit integers:

    words      the packed token ids, in blocks (see `simple8b`)
    blocks     the word offset of each block, plus the final end offset
    documents  the token offset of each document, plus the final end offset
    doc_ids    the document ids; documents with a null id come last
    footer     the lengths of the four sections above, and `MAGIC`

A Parquet table `manifest` next to the files records each file's start offset in the full stream.
"""

import math
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from tallymill.llm import simple8b
from tallymill.llm.task_files import create_file, open_file, part_name
from tallymill.llm.texts import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    lengths_to_offsets,
    null_to_empty,
)
from tallymill.llm.tokenizing import (
    BatchEncoder,
    drops_whitespace,
    supports_stem_encoding,
    make_library_encoder,
    load_tokenizer,
    read_definition,
    disable_cache,
)
from tallymill.operators.ranking import running_totals
from tallymill.sources.folders import to_absolute_uri, output_folder
from tallymill.sources.scratch import checkpoint

MAGIC = b"S8BIDS01"
MANIFEST_SCHEMA = (
    "file string, number int, n_documents bigint, n_tokens bigint, start bigint"
)

_NUMBER = np.dtype("<i8")
_FOOTER_BYTES = 4 * _NUMBER.itemsize + len(MAGIC)
_IDS_AT_ONCE = 1 << 18
# Encoding a batch takes tens of times its size in memory, plus one scan of the word cache.
_TEXT_BYTES_AT_ONCE = BATCH_BYTES
# Per-document overhead added to the text size, so files of empty documents are bounded too.
_DOCUMENT_BYTES = 32


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    file_text_bytes: int = 192 * 1024 * 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to a new folder.

    Null or empty text produces only `end_id`. Rows with duplicate ids are all written, ordered by
    text hash, and null ids sort last. Documents are never truncated or split across files.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    definition = read_definition(tokenizer_file)
    texts = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        null_to_empty(text_column).alias("text"),
    )
    total_bytes = texts.agg(
        zeroifnull(F.sum(octet_length("text") + _DOCUMENT_BYTES))
    ).first()[0]
    n_files = max(
        math.ceil(total_bytes / file_text_bytes), spark.sparkContext.defaultParallelism
    )
    # Text compresses better than token ids, so sort first and tokenize after the shuffle.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_texts = texts.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )

    with output_folder(spark, path) as target:
        folder = to_absolute_uri(spark, target)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _write_part(batches, folder, definition, end_id)

        files = sorted_texts.mapInArrow(
            write_partition, "file string, n_documents bigint, n_tokens bigint"
        )
        file_stats = checkpoint(files).withColumn("one", lit(1))
        manifest = running_totals(file_stats, ["one", "n_tokens"], ["file"]).selectExpr(
            "file",
            "int(running_one - 1) AS number",
            "n_documents",
            "n_tokens",
            "running_n_tokens - n_tokens AS start",
        )
        manifest.write.parquet(f"{target}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files as (doc_id, start, token_ids), where `start` is the global token offset."""
    limit_arrow_batch_size(spark)
    folder = to_absolute_uri(spark, path)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['file']}") as source:
                yield from TokenFile(source).documents(entry["start"])

    partitioned_by_file = manifest.repartitionById(max(manifest.count(), 1), "number")
    return partitioned_by_file.mapInArrow(
        read_partition, "doc_id bigint, start bigint, token_ids array<int>"
    )


class TokenFile:
    """Random-access token file reader that decodes only the blocks it needs."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer = source.read_at(_FOOTER_BYTES, max(source.size() - _FOOTER_BYTES, 0))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        self._source = source
        _, *section_offsets = lengths_to_offsets(np.frombuffer(footer, _NUMBER, 4))
        self._blocks, self._starts, self._doc_ids = (
            self._numbers(*bounds) for bounds in pairwise(section_offsets)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [start, stop) of this file."""
        start_block, offset_in_block = divmod(start, simple8b.BLOCK_IDS)
        stop_block = -(-stop // simple8b.BLOCK_IDS)
        words = self._numbers(self._blocks[start_block], self._blocks[stop_block]).view(
            "<u8"
        )
        return simple8b.decode(words)[offset_in_block : offset_in_block + stop - start]

    def documents(self, file_start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents as (doc_id, start, token_ids), in batches bounded by token count."""
        doc_offsets = self._starts
        null_doc_ids = pa.nulls(len(doc_offsets) - 1 - len(self._doc_ids), pa.int64())
        doc_ids = pa.concat_arrays([pa.array(self._doc_ids), null_doc_ids])
        batch_bounds = np.searchsorted(
            doc_offsets, [*range(0, doc_offsets[-1], _IDS_AT_ONCE), doc_offsets[-1]]
        )
        for low, high in pairwise(np.unique(batch_bounds)):
            ids = self.ids(doc_offsets[low], doc_offsets[high]).view(np.int32)
            offsets = (doc_offsets[low : high + 1] - doc_offsets[low]).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[low:high],
                    "start": file_start + doc_offsets[low:high],
                    "token_ids": pa.ListArray.from_arrays(offsets, ids),
                }
            )

    def _numbers(self, start: int, stop: int) -> np.ndarray:
        content = self._source.read_at(
            (stop - start) * _NUMBER.itemsize, start * _NUMBER.itemsize
        )
        return np.frombuffer(content, _NUMBER)


def _write_part(
    batches: Iterator[pa.RecordBatch], folder: str, definition: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Write one partition of (doc_id, text) rows to a token file and yield its manifest entry."""
    if (first_batch := next(batches, None)) is None:
        return
    name = part_name(".s8b")
    block_lengths, doc_lengths, doc_ids = [], [], []

    with create_file(f"{folder}/{name}") as out:

        def write_blocks(ids: np.ndarray) -> None:
            words, words_per_block = simple8b.encode(ids)
            out.write(words.astype("<u8").tobytes())
            block_lengths.append(words_per_block)

        buffered_ids = np.empty(0, np.int32)
        for batch_doc_ids, encoded in _encode_batches(
            chain([first_batch], batches), definition
        ):
            offsets = encoded.offsets.to_numpy()
            doc_lengths.append(np.diff(offsets) + 1)
            doc_ids.append(batch_doc_ids.drop_null().to_numpy().copy())
            buffered_ids = np.append(
                buffered_ids, np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
            )
            if len(buffered_ids) >= _IDS_AT_ONCE:
                n_to_flush = len(buffered_ids) - len(buffered_ids) % simple8b.BLOCK_IDS
                write_blocks(buffered_ids[:n_to_flush])
                buffered_ids = buffered_ids[n_to_flush:]
        write_blocks(buffered_ids)

        block_offsets, doc_offsets = (
            lengths_to_offsets(np.concatenate(sizes))
            for sizes in (block_lengths, doc_lengths)
        )
        index_sections = [block_offsets, doc_offsets, np.concatenate(doc_ids)]
        footer = [block_offsets[-1], *map(len, index_sections)]
        out.write(
            np.concatenate([*index_sections, footer]).astype(_NUMBER).tobytes() + MAGIC
        )
    pa.default_memory_pool().release_unused()
    entry = {
        "file": [name],
        "n_documents": [len(doc_offsets) - 1],
        "n_tokens": doc_offsets[-1:],
    }
    yield pa.record_batch(entry)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], definition: str
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Tokenize (doc_id, text) rows, yielding document ids and token ids in size-bounded batches."""
    tokenizer = load_tokenizer(definition)
    disable_cache(tokenizer)
    by_word = drops_whitespace(tokenizer)
    by_stem = supports_stem_encoding(tokenizer)
    encode = BatchEncoder(make_library_encoder(tokenizer), by_word, by_stem)
    for batch in _rebatch_by_size(batches):
        yield batch["doc_id"], encode(batch["text"])
        # Arrow's memory pool retains freed pages, leaving them unavailable to NumPy and the executor.
        pa.default_memory_pool().release_unused()


def _rebatch_by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split or merge batches so that each exceeds `_TEXT_BYTES_AT_ONCE` by at most its last row."""
    pending, remaining_bytes = [], _TEXT_BYTES_AT_ONCE
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _DOCUMENT_BYTES
        )
        start = 0
        while (
            stop := int(np.searchsorted(offsets, offsets[start] + remaining_bytes))
        ) <= len(batch):
            yield pa.concat_batches([*pending, batch[start:stop]])
            pending = []
            remaining_bytes = _TEXT_BYTES_AT_ONCE
            start = stop
        if start < len(batch):
            pending.append(batch[start:])
            remaining_bytes -= offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_batches(pending)
