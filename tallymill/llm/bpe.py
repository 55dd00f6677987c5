"""BPE encoding and decoding of whole texts by a compiled automaton (see `bpe_automaton`).

The results equal those of the tokenizers library for the same byte-level BPE file. That library
only normalises texts and cuts them into words here; no id comes from its BPE model.
"""

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce

from tallymill.llm.bpe_automaton import TokenAutomaton, compile_merges
from tallymill.llm.texts import limit_arrow_batch_size, null_to_empty
from tallymill.llm.tokenizing import (
    BatchEncoder,
    Encode,
    drops_whitespace,
    supports_stem_encoding,
    load_tokenizer,
    read_definition,
    make_word_splitter,
)

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def with_token_ids(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Add `token_ids`, the encoding of each whole text. Null and empty texts have no ids.

    No special tokens are added, but one that is spelled out in a text gets its id. Nothing is cut
    or padded, and no other column is read: each row, repeated or not, gives one row, and an empty
    table none. An input column `token_ids` is replaced.
    """
    limit_arrow_batch_size(docs.sparkSession)
    definition = read_definition(tokenizer_file)
    spec = _validate_spec(json.loads(definition))
    model = spec["model"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    automaton = compile_merges(
        model["vocab"], merges, model.get("end_of_word_suffix") or ""
    )
    added = {token["content"]: token["id"] for token in spec["added_tokens"]}
    splitter = _strip_model(spec)
    library = load_tokenizer(definition)
    by_word = drops_whitespace(library)
    by_stem = supports_stem_encoding(library)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BatchEncoder(
            _make_automaton_encoder(automaton, splitter, added), by_word, by_stem
        )
        yield from map(encoder, batches)

    # Marked so that each later use of the column does not get its own copy of the call.
    return docs.withColumn(
        "token_ids", encode.asNondeterministic()(null_to_empty(text_column))
    )


def with_decoded_text(
    encoded: DataFrame, tokenizer_file: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Add `decoded`: the labels of the arcs that the ids name, special tokens included.

    The labels are joined by the file's decoder, or by spaces if it has none. Null and unknown ids
    are passed over, and a null list gives the empty text.
    """
    limit_arrow_batch_size(encoded.sparkSession)
    spec = _validate_spec(json.loads(read_definition(tokenizer_file)))
    named = {number: label for label, number in spec["model"]["vocab"].items()}
    named |= {token["id"]: token["content"] for token in spec["added_tokens"]}
    labels = pa.array(
        [named.get(number) for number in range(max(named) + 1)], pa.string()
    )
    joiner = _strip_model(spec)

    @arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        emitted = _ids_to_labels(lists, labels)
        decoder = load_tokenizer(joiner).decoder
        if decoder is None:
            return pc.binary_join(emitted, " ")
        return pa.array(map(decoder.decode, emitted.to_pylist()), pa.string())

    ids = coalesce(ids_column, array().cast("array<int>"))
    return encoded.withColumn("decoded", decode(ids))


def _validate_spec(spec: dict) -> dict:
    options = [name for name in _UNSUPPORTED_MODEL_OPTIONS if spec["model"].get(name)]
    for token in spec["added_tokens"]:
        options += [name for name in _UNSUPPORTED_TOKEN_OPTIONS if token[name]]
        options += ["normalized"] * bool(token["normalized"] and spec["normalizer"])
    if "merges" not in spec["model"] or options:
        raise ValueError(
            f"not a plain BPE tokenizer: {', '.join(options) or 'no merges'}"
        )
    return spec


def _strip_model(spec: dict) -> str:
    """The definition of a tokenizer that has the same steps around its model, but no tokens."""
    empty = {"type": "BPE", "vocab": {}, "merges": []}
    return json.dumps(
        spec | {"model": empty, "added_tokens": [], "post_processor": None}
    )


def _make_automaton_encoder(
    automaton: TokenAutomaton, splitter: str, added: dict[str, int]
) -> Encode:
    split = make_word_splitter(load_tokenizer(splitter))
    longest_first = sorted(added, key=len, reverse=True)
    around_added = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    ).split

    def encode(text: str) -> list[int]:
        ids = []
        for part in around_added(text):
            if part in added:
                ids.append(added[part])
            else:
                for word in split(part):
                    ids += automaton.encode(word)
        return ids

    return encode


def _ids_to_labels(lists: pa.ListArray, labels: pa.Array) -> pa.ListArray:
    ids = lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(labels)))
    emitted = labels.take(pc.if_else(in_range, ids, None))
    offsets = pc.subtract(lists.offsets, lists.offsets[0])
    if emitted.null_count:
        known = pc.cumulative_sum(emitted.is_valid().cast(pa.int32()))
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), known]).take(offsets)
    return pa.ListArray.from_arrays(offsets, emitted.drop_null())
