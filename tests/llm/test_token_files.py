import mmap
import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from itertools import accumulate, pairwise
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import simple8b, token_files
from tallymill.llm.token_files import TokenFile, read_token_files, write_token_files
from tallymill.llm.tokenizing import read_definition
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

ESCAPE = simple8b.ESCAPE


def generate_mixed_width_ids():
    rng = np.random.default_rng(0)
    segments = [
        rng.integers(0, 2**bits, rng.integers(100, 900)) for bits in [*range(33)] * 2
    ]
    boundary_ids = [
        ESCAPE - 1,
        ESCAPE,
        ESCAPE,
        ESCAPE + 1,
        2 * ESCAPE,
        2 * ESCAPE + 1,
        2**32 - 1,
    ]
    return np.concatenate([[0] * 400, boundary_ids, *segments])


def test_simple8b_round_trip_covers_all_bit_widths_and_selectors():
    ids = generate_mixed_width_ids()
    words, _ = simple8b.encode(ids)
    assert np.array_equal(simple8b.decode(words), ids)
    assert set((words >> np.uint64(60)).tolist()) == set(range(16))


def test_simple8b_blocks_decode_independently():
    ids = generate_mixed_width_ids()
    words, words_per_block = simple8b.encode(ids)
    for index, block in enumerate(np.split(words, np.cumsum(words_per_block))):
        assert np.array_equal(
            simple8b.decode(block), ids[index * 1024 : (index + 1) * 1024]
        )


@pytest.mark.parametrize(
    "ids, words",
    [
        ([], []),
        ([0] * 240, [0]),
        ([7], [15 << 60 | 7]),
        (
            [1, 2, 3, 5000, 9],
            [12 << 60 | 5000 << 45 | 3 << 30 | 2 << 15 | 1, 15 << 60 | 9],
        ),
        ([1, ESCAPE + 6, 2], [12 << 60 | 2 << 45 | 6 << 30 | ESCAPE << 15 | 1]),
    ],
)
def test_simple8b_packs_maximum_ids_per_word(ids, words):
    assert simple8b.encode(np.array(ids, np.int64))[0].tolist() == words


def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, monkeypatch, tokenizer_file, library_ids, tiny_batches
):
    monkeypatch.setattr(token_files, "_IDS_AT_ONCE", 3000)
    monkeypatch.setattr(token_files, "_TEXT_BYTES_AT_ONCE", 5000)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        *(generate_text(i, 150) for i in range(120)),
    ]
    path = str(tmp_path / "token files")
    write_token_files(
        documents(spark, enumerate(texts, -5)), path, tokenizer_file, end_id=2
    )

    expected = [[*library_ids(text), 2] for text in texts]
    offsets = accumulate(map(len, expected), initial=0)
    assert rows(read_token_files(spark, path)) == list(
        zip(range(-5, 999), offsets, expected)
    )

    token_stream = [token for ids in expected for token in ids]
    files = sorted((tmp_path / "token files").glob("*.s8b"))
    assert len(files) > 1
    assert sum(file.stat().st_size for file in files) < 2.2 * len(token_stream)
    with pa.OSFile(str(files[0])) as source:
        assert TokenFile(source).ids(1000, 5000).tolist() == token_stream[1000:5000]
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(files[0].read_bytes()[:-8]))


def test_handles_edge_case_ids_empty_input_and_conflicting_columns(
    spark, tmp_path, tokenizer_file
):
    records = [(None, "b"), (3, "a"), (3, "a"), (2**62, None)]
    docs_df = with_conflicting_columns(
        documents(spark, records), "start", "file", "token_ids"
    )
    write_token_files(docs_df, str(tmp_path / "odd"), tokenizer_file, end_id=2)
    actual = rows(
        read_token_files(spark, str(tmp_path / "odd")), "start", "doc_id", "token_ids"
    )
    assert actual == [
        (0, 3, [320, 2]),
        (2, 3, [320, 2]),
        (4, 2**62, [2]),
        (5, None, [321, 2]),
    ]

    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path / "odd"), tokenizer_file, end_id=2)
    write_token_files(
        docs_df.limit(0), str(tmp_path / "none"), tokenizer_file, end_id=2
    )
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []


def write_as_task(folder, texts, tokenizer_file, cuts=()):
    """Write a token file in-process from batches split at `cuts` and return its path."""
    full_batch = pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})
    batches = (
        full_batch[start:stop] for start, stop in pairwise([0, *cuts, len(texts)])
    )
    with patch.object(token_files, "part_name", return_value="part.s8b"):
        list(
            token_files._write_part(
                batches, folder.as_uri(), read_definition(tokenizer_file), 2
            )
        )
    return folder / "part.s8b"


def read_token_ids(path):
    with pa.OSFile(str(path)) as source:
        return pa.Table.from_batches(TokenFile(source).documents())[
            "token_ids"
        ].to_pylist()


def resident_bytes_after_tasks(folder, tokenizer_file, n_tasks):
    texts, rss_bytes = [generate_text(0, 40_000)], []
    for _ in range(n_tasks):
        write_as_task(folder, texts, tokenizer_file)
        rss_bytes.append(
            int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE
        )
    return rss_bytes


def test_peak_memory_does_not_scale_with_batch_size(
    tmp_path, tokenizer_file, library_ids
):
    texts = [generate_text(i, 300) for i in range(100)]
    peak_bytes = []
    for n_copies in (20, 80):
        tracemalloc.start()
        try:
            path = write_as_task(tmp_path, texts * n_copies, tokenizer_file)
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
    assert peak_bytes[1] < 1.5 * peak_bytes[0]
    assert (
        read_token_ids(path) == [[*library_ids(text), 2] for text in texts] * n_copies
    )


def test_reused_worker_does_not_leak_memory(tmp_path, tokenizer_file):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        rss_bytes = pool.submit(
            resident_bytes_after_tasks, tmp_path, tokenizer_file, 30
        ).result()
    assert min(rss_bytes[-5:]) - max(rss_bytes[:5]) < 30 * 1024 * 1024


@pytest.mark.parametrize("portion_bytes", [1, 64, 5000])
def test_output_is_independent_of_batch_and_chunk_sizes(
    tmp_path, monkeypatch, tokenizer_file, portion_bytes
):
    texts = [
        *[""] * 6,
        *EDGE_CASE_TEXTS[1:],
        generate_text(0, 5000),
        *(generate_text(i, 150) for i in range(20)),
    ]
    expected = write_as_task(tmp_path / "whole", texts, tokenizer_file).read_bytes()
    monkeypatch.setattr(token_files, "_IDS_AT_ONCE", 3000)
    monkeypatch.setattr(token_files, "_TEXT_BYTES_AT_ONCE", portion_bytes)
    chunked_path = write_as_task(
        tmp_path / "cut", texts, tokenizer_file, cuts=[1, 4, 4, 9, 30]
    )
    assert chunked_path.read_bytes() == expected
