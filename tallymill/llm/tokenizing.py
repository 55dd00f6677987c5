"""Tokenizer loading and batch encoding, with a per-task cache to avoid re-encoding words."""

import os
import re
import string
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tallymill.llm.texts import as_bytes, lengths_to_offsets, split_words

Encode = Callable[[str], list[int]]

_IDS = pa.list_(pa.int32())
_MEMO_BYTES = 64 * 1024 * 1024
_PLAIN_LETTERS = f"{string.ascii_lowercase}ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
# Common trailing punctuation, and probes for how a tokenizer handles whitespace and punctuation.
_TRAILING_PUNCTUATION = ".,;:!?#$%&*"
_SPACING_PROBE = " It's  12 ,\t,a\nb\r\n\n? \x0b!\x0c \u0301e ' s "
_STEM_PROBE = [
    "iPhone",
    "THE",
    "It'S?!",
    "x1y...",
    *(f"Word{mark}" for mark in _TRAILING_PUNCTUATION),
]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """Read a tokenizer's JSON. It ships in the task closure, so executors don't need the file."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def disable_cache(tokenizer: Tokenizer) -> None:
    """Disable the tokenizer model's word cache. Token ids are unaffected.

    The cache outlives the tokenizer, so a reused Python worker would leak memory with every task.
    """
    if resize := getattr(tokenizer.model, "_resize_cache", None):
        resize(0)


def drops_whitespace(tokenizer: Tokenizer) -> bool:
    """Return whether whitespace is only a delimiter, so words can be encoded independently."""
    text_ids, *ids_per_word = map(
        make_library_encoder(tokenizer), [_SPACING_PROBE, *_SPACING_PROBE.split()]
    )
    flattened_ids = [token for ids in ids_per_word for token in ids]
    return text_ids == flattened_ids and all(
        content.split() == [content] for content in _get_added_tokens(tokenizer)
    )


def supports_stem_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether a word encodes as its lowercase stem followed by its trailing punctuation."""
    encode, (stems, suffixes) = make_library_encoder(
        tokenizer
    ), _split_trailing_punctuation(pa.array(_STEM_PROBE))
    splits = zip(_STEM_PROBE, stems.to_pylist(), suffixes.to_pylist(), strict=True)
    encodings_match = all(
        encode(word) == encode(stem) + encode(suffix) for word, stem, suffix in splits
    )
    return encodings_match and all(
        "<" in content for content in _get_added_tokens(tokenizer)
    )


def make_word_splitter(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Return a function that normalizes and pre-tokenizes a text into the model's input words."""
    split = _make_library_splitter(tokenizer)
    fast_normalize = _make_fast_normalizer(tokenizer)
    return lambda text: [word] if (word := fast_normalize(text)) else split(text)


def make_library_encoder(tokenizer: Tokenizer) -> Encode:
    """Return an encoder backed by the tokenizers library that adds no special tokens."""
    tokenize = tokenizer.model.tokenize
    fast_normalize = _make_fast_normalizer(tokenizer)

    def encode(text: str) -> list[int]:
        if word := fast_normalize(text):
            return [token.id for token in tokenize(word)]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return encode


class BatchEncoder:
    """Encodes batches of texts into lists of token ids.

    `by_word` encodes word by word with a bounded cache, and requires `drops_whitespace`.
    `by_stem` reduces the number of distinct words, and also requires `supports_stem_encoding`.
    """

    def __init__(self, encode: Encode, by_word: bool, by_stem: bool) -> None:
        self._encode = encode
        self._by_word = by_word
        self._by_stem = by_stem
        self._memo = pa.schema({"word": pa.string(), "ids": _IDS}).empty_table()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return self._encoded(texts)
        words = split_words(texts)
        vocabulary = words.vocabulary.cast(pa.string())
        vocabulary_ids = (
            self._ids_by_stem(vocabulary) if self._by_stem else self._ids_of(vocabulary)
        )
        ids = vocabulary_ids.take(words.codes)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _ids_by_stem(self, words: pa.Array) -> pa.ListArray:
        parts = pa.concat_arrays(_split_trailing_punctuation(words)).dictionary_encode()
        ids = self._ids_of(parts.dictionary).take(
            parts.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        return pa.ListArray.from_arrays(ids.offsets.to_numpy()[::2], ids.values)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words. A full cache evicts all other words, which favors frequent ones."""
        positions = pc.index_in(self._memo["word"], words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_entries = pa.table(
            {"word": words.take(misses), "ids": self._encoded(words.take(misses))}
        )
        batch_entries = pa.concat_tables(
            [self._memo.filter(positions.is_valid()), new_entries]
        )
        is_full = self._memo.nbytes > _MEMO_BYTES
        self._memo = (
            batch_entries if is_full else pa.concat_tables([self._memo, new_entries])
        )
        return (
            batch_entries["ids"]
            .combine_chunks()
            .take(np.argsort(np.concatenate([hits, misses])))
        )

    def _encoded(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = array("i"), array("i", [0])
        for text in as_bytes(texts):
            ids.fromlist(self._encode(text.decode(errors="replace")))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.array(offsets), np.array(ids))


def _get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _make_library_splitter(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    normalize = (tokenizer.normalizer or normalizers.Sequence([])).normalize_str
    split = (tokenizer.pre_tokenizer or pre_tokenizers.Sequence([])).pre_tokenize_str
    return lambda text: [word for word, _ in split(normalize(text))]


def _make_fast_normalizer(tokenizer: Tokenizer) -> Callable[[str], str | None]:
    """Build a fast normalizer for strings of `_PLAIN_LETTERS`. It returns None for other text.

    Normalization and pre-tokenization dominate the library's runtime. A translation table can
    replace them for such strings if they don't split the alphabet and map each letter independently.
    """
    split = _make_library_splitter(tokenizer)
    is_plain = re.compile(f"[{_PLAIN_LETTERS}]+").fullmatch
    translation_table = {
        ord(letter): "".join(split(letter)) for letter in _PLAIN_LETTERS
    }
    maps_per_letter = split(_PLAIN_LETTERS) == [
        _PLAIN_LETTERS.translate(translation_table)
    ]
    if not maps_per_letter or any(map(is_plain, _get_added_tokens(tokenizer))):
        return lambda text: None
    return lambda text: is_plain(text) and text.translate(translation_table)


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split words into lowercase stems ending in an ASCII letter, and trailing punctuation.

    Other words are left unchanged, as are words with a '<', which may contain a special token.
    """
    trimmed = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    last_byte = pc.binary_slice(trimmed.view(pa.binary()), -1, 2**31).view(pa.string())
    is_splittable = pc.and_not(
        pc.ascii_is_alpha(last_byte), pc.match_substring(words, "<")
    )
    stems = pc.if_else(is_splittable, pc.ascii_lower(trimmed), words)
    lengths, stem_lengths = (
        pc.binary_length(strings).to_numpy() for strings in (words, stems)
    )
    offsets = lengths_to_offsets(
        np.column_stack([stem_lengths, lengths - stem_lengths]).ravel()
    )
    buffers = pa.py_buffer(offsets.astype(np.int32)), words.buffers()[2]
    return [stems, pa.StringArray.from_buffers(2 * len(words), *buffers)[1::2]]
