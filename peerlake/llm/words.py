"""Tokenize batches of texts into words without allocating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlake.llm.arrays import lengths_to_offsets, is_run_start
from peerlake.llm.memory import release_free_memory

# Approximate bytes of text a task processes at a time, to bound memory usage.
SLICE_BYTES = 2 << 20

_SPACE = ord(" ")


def _make_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    table = bytearray(bytes(range(256)).lower())
    for byte in separators:
        table[byte] = _SPACE
    return bytes(table)


WHITESPACE_TRANSLATION = _make_translation_table(b"\t\n\v\f\r")
PUNCTUATION_TRANSLATION = _make_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


class Words(NamedTuple):
    """Dictionary-encoded words. Text `i` contains `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def vocabulary_hashes(self) -> np.ndarray:
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        return hashes.view(np.int64)


def to_utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_at_offsets(data: bytes, starts: np.ndarray) -> pa.Array:
    """Split `data` at the `starts` offsets without copying it."""
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def encode_pieces(data: bytes, starts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Split `data` at `starts` and dictionary-encode the pieces, returning (codes, dictionary)."""
    encoded = split_at_offsets(data, starts).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def encode_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the rows of `matrix`, returning (codes, distinct rows)."""
    matrix, width = np.ascontiguousarray(matrix), matrix.shape[1]
    buffers = [None, pa.py_buffer(matrix.ravel())]
    rows = pa.Array.from_buffers(
        pa.binary(width * matrix.itemsize), len(matrix), buffers
    )
    encoded = rows.dictionary_encode()
    data = encoded.dictionary.buffers()[1] or b""
    count = len(encoded.dictionary) * width
    distinct_rows = np.frombuffer(data, matrix.dtype, count).reshape(-1, width)
    return encoded.indices.to_numpy(), distinct_rows


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation: bytes = WHITESPACE_TRANSLATION
) -> Words:
    """Tokenize complete texts into words, lowercasing A-Z. Null texts produce no words."""
    data, text_offsets = to_utf8_buffer(texts)
    normalized = data.translate(translation)
    in_word = np.frombuffer(normalized, np.uint8) != _SPACE
    is_word_start = is_run_start(in_word)
    is_word_start[text_offsets[text_offsets < len(normalized)]] = True
    is_word_start &= in_word
    word_bytes = normalized.translate(None, b" ")
    codes, vocabulary = encode_pieces(
        word_bytes, np.flatnonzero(is_word_start[in_word])
    )
    return Words(
        codes, np.searchsorted(np.flatnonzero(is_word_start), text_offsets), vocabulary
    )


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return evenly sized slices of complete texts, each at most `size` bytes plus one text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    num_slices = -(-offsets[-1] // size)
    starts = np.flatnonzero(
        is_run_start(offsets[:-1] * num_slices // max(offsets[-1], 1))
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, one size-bounded slice at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays([func(texts[rows]) for rows in text_slices(texts)])
        release_free_memory()
        return results

    return F.arrow_udf(apply_in_slices, return_type)(text)
