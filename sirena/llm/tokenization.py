"""Tokenize full texts with a ``tokenizers`` file, caching the token IDs of distinct words on each worker.

Most tokenizers never merge across the start of a word. For those, texts are split into words with Arrow, only
cache misses are passed to the tokenizer, and the token IDs are assembled with array lookups.
"""

import os
import string
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Encoding, Tokenizer

from sirena.llm.arrays import iter_bounded_slices, text_bytes, iter_text_batches
from sirena.llm.documents import share, to_valid_utf8

ID_BYTES = 4

_SLICE_BYTES = 2**23
_CACHE_BYTES = 40 * 2**20
_BYTES_PER_CALL = 2**11

# Word-boundary edge cases. Per-word encoding is enabled only if it leaves the token IDs of this text unchanged.
_BOUNDARY_TEST = (
    "  It's 12 345,  said\tO'Neil.\n\n Ünï \u0301x \xa0 \xa0y -- (z)\n  \n"
    "ΟΔΟΣ 日本 語!\r\nend.\nnew 's e.g., a.com?! x;y:  "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return str(Path(folder) / name)


def _byte_mask(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), list(map(ord, characters)))


def _pre_tokenize(
    texts: pa.Array, marks: set[str], plain: bool
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each word's leading space and trailing ``marks``; return the words and per-text offsets.

    ``plain`` normalises newlines to spaces and lowercases A-Z after a space, so a word has the same form at the
    start of a line or sentence as within it.
    """
    data, offsets = text_bytes(texts)
    if plain:
        data = np.where(data == ord("\n"), np.uint8(ord(" ")), data)
        data[1:][
            (data[:-1] == ord(" ")) & (data[1:] >= ord("A")) & (data[1:] <= ord("Z"))
        ] += ord("a") - ord("A")
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[1:-1] |= (
        _byte_mask(string.ascii_letters)[data[:-1]] & _byte_mask(marks)[data[1:]]
    )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, offsets)


class CachingEncoder:
    """Wraps a tokenizer with a size-limited cache of encoded words. No special tokens are added."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())
        added_tokens = " ".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        marks = set(string.punctuation) - set(added_tokens) - {"'"}
        probe = " ".join(
            [
                _BOUNDARY_TEST,
                *(f"a{mark}b" for mark in marks),
                added_tokens,
                added_tokens.title(),
            ]
        )
        splitters = (
            partial(_pre_tokenize, marks=marks, plain=plain) for plain in (True, False)
        )
        expected_ids = self._encode([probe]).ids
        self.by_word = next(
            (
                s
                for s in splitters
                if self._encode(s(pa.array([probe]))[0].tolist()).ids == expected_ids
            ),
            None,
        )

    def _encode(self, pieces: list[str]) -> Encoding:
        return self.tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )

    def _encode_each(self, pieces: pa.Array) -> list[pa.Array]:
        encoded = []
        texts = pieces.to_numpy(zero_copy_only=False)
        for batch_slice in iter_bounded_slices(
            text_bytes(pieces)[1][1:], _BYTES_PER_CALL
        ):
            encoding = self._encode(texts[batch_slice].tolist())
            offsets = (
                np.searchsorted(
                    encoding.word_ids,
                    np.arange(batch_slice.stop - batch_slice.start + 1),
                )
                * ID_BYTES
            )
            encoded.append(_to_binary_array(offsets, np.array(encoding.ids, "<u4")))
        return encoded

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Look up the token IDs of each word, encoding and caching any misses.

        The hash table is built on the input words and probed with the cache, so the cache needs no index of its own.
        """
        input_indices = (
            pc.index_in(self.words, distinct_words)
            .fill_null(len(distinct_words))
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(input_indices) + np.arange(len(misses))
        self.words = pa.concat_arrays([self.words, distinct_words.take(misses)])
        self.ids = pa.concat_arrays(
            [self.ids, *self._encode_each(self.words[len(input_indices) :])]
        )
        return self.ids.take(cache_indices[:-1])

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text, packed as little-endian uint32 values."""
        if not self.by_word:
            return pa.concat_arrays(self._encode_each(texts))
        pa.default_memory_pool().release_unused()
        words, text_offsets = self.by_word(texts)
        words = words.dictionary_encode()
        ids, id_offsets = text_bytes(self._ids_of(words.dictionary).take(words.indices))
        while self.words.nbytes + self.ids.nbytes > _CACHE_BYTES:
            # Frequent words tend to be cached early, so evict the newest entries first.
            new_size = len(self.words) * 7 // 8
            self.words, self.ids = self.words[:new_size], self.ids[:new_size]
        return _to_binary_array(id_offsets[text_offsets], ids)


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def token_ids(spark: SparkSession, path: str, text: Column | str = "text") -> Column:
    """Return the token IDs of the full text as a binary column of little-endian uint32s. Null text has no tokens."""
    encoder = share(spark, CachingEncoder(path))

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(batches, _SLICE_BYTES):
            yield encoder.value(texts).cast(pa.binary())

    return encode(to_valid_utf8(text))


def token_count(spark: SparkSession, path: str, text: Column | str = "text") -> Column:
    """Return the number of tokens in the full text, or zero for null text."""
    encoder = share(spark, CachingEncoder(path))

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(batches, _SLICE_BYTES):
            yield pa.array(np.diff(text_bytes(encoder.value(texts))[1]) // ID_BYTES)

    return count_tokens(to_valid_utf8(text))
