"""Encode texts as token ids using a `tokenizers` file.

Byte-level BPE never merges across pre-tokenizer boundaries. Texts are therefore split into pieces
at a subset of those boundaries, and the library encodes only the cache misses. This produces
identical ids at a tenth of the cost. Other tokenizers encode full texts.
"""

import codecs
import json
import os
import re
import string
from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from peerlake.llm.arrays import lengths_to_offsets
from peerlake.llm.memory import release_free_memory
from peerlake.llm.piece_cache import PieceCache
from peerlake.llm.words import text_slices, to_utf8_buffer
from peerlake.sources.files import Folder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CACHE_BYTES = 32 << 20

# Cache lookups use about 30x the text size in memory, so process texts in small chunks.
_STEP_BYTES = 512 << 10
_WORDS_PER_CALL = 32
# This byte never occurs in valid UTF-8, so BPE learns no merges for it.
_SEPARATOR_BYTE = 0xFF
# Pieces the byte-level pre-tokenizer never splits: an optional space, then ASCII/Latin-1 letters.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ÿ]+\z"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IN_WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_ENDS_LATIN_1_LETTER = np.array([chr(0x40 + byte).isalpha() for byte in range(256)])
# ASCII punctuation, excluding characters used in special tokens.
_PUNCTUATION = "".join(char for char in string.punctuation if char not in "<>|_/-")
_CAN_START_PIECE = bytes(chr(byte) in f" \n{_PUNCTUATION}" for byte in range(256))


class Encoder:
    """A tokenizer that encodes batches of texts without adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_piece = _splits_like_byte_level(config)
        self._break_id = _get_separator_id(config["model"]) if self._by_piece else None
        self._model_only = Tokenizer(self._tokenizer.model)
        self._cache = PieceCache(CACHE_BYTES)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        encode_chunk = self._encode_by_piece if self._by_piece else self._encode_each
        chunks = [encode_chunk(texts[rows]) for rows in text_slices(texts, _STEP_BYTES)]
        encoded = pa.concat_arrays([_extract_token_ids([]), *chunks])
        return encoded.values.to_numpy(), encoded.offsets.to_numpy().astype(np.int64)

    def _encode_by_piece(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = to_utf8_buffer(texts)
        starts = _piece_starts(data, text_offsets)
        ids, counts = self._cache.ids_of(data, starts, self._encode_pieces)
        token_offsets = lengths_to_offsets(counts)[
            np.searchsorted(starts, text_offsets)
        ]
        return pa.ListArray.from_arrays(token_offsets, ids)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        if self._break_id is None:
            return self._encode_each(pieces)
        is_word = np.array(pc.match_substring_regex(pieces, _PLAIN_WORD), bool)
        words = pieces.filter(is_word)
        non_words = pieces.filter(~is_word)
        ids = pa.concat_arrays(
            [self._encode_words(words), self._encode_each(non_words)]
        )
        return ids.take(
            np.where(is_word, is_word.cumsum(), len(words) + (~is_word).cumsum()) - 1
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words joined by `_SEPARATOR_BYTE`, skipping the unneeded pre-tokenization."""
        data, offsets = to_utf8_buffer(words)
        delimited = np.insert(
            np.frombuffer(data, np.uint8), offsets[1:], _SEPARATOR_BYTE
        )
        symbols, _ = codecs.charmap_decode(delimited.tobytes(), "strict", _BYTE_SYMBOLS)
        chunk_starts = (offsets + np.arange(len(offsets)))[:-1:_WORDS_PER_CALL].tolist()
        chunks = [
            symbols[start:stop]
            for start, stop in pairwise([*chunk_starts, len(symbols)])
        ]
        encodings = self._model_only.encode_batch_fast(chunks, add_special_tokens=False)
        ids = _extract_token_ids(encodings).values.to_numpy()
        separator_indices = np.flatnonzero(ids == self._break_id)
        word_ends = separator_indices - np.arange(len(separator_indices))
        return pa.ListArray.from_arrays(
            np.append(0, word_ends), np.delete(ids, separator_indices)
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        text_list = texts.fill_null("").to_pylist()
        return _extract_token_ids(
            self._tokenizer.encode_batch_fast(text_list, add_special_tokens=False)
        )


def shared_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a getter that caches one encoder per Python worker.

    Only the driver reads the file. `path` defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = Folder(spark, os.path.dirname(path) or ".").read_text(
        os.path.basename(path)
    )
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            release_free_memory()
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _extract_token_ids(encodings: Iterable[Encoding]) -> pa.ListArray:
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _splits_like_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    safe_token_pattern = rf"<[^\s{re.escape(_PUNCTUATION)}]+>"
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token["lstrip"]
            or token["rstrip"]
            or not re.fullmatch(safe_token_pattern, token["content"])
            for token in definition["added_tokens"]
        ),
    ]
    component_types = pre_tokenizer.get("type"), model.get("type")
    return component_types == ("ByteLevel", "BPE") and not any(unsupported_options)


def _get_separator_id(model: dict) -> int | None:
    """Return the id of `_SEPARATOR_BYTE`, or None if it could change how adjacent words encode."""
    symbol = _BYTE_SYMBOLS[_SEPARATOR_BYTE]
    has_merges = any(symbol in token and token != symbol for token in model["vocab"])
    return (
        None if has_merges or model.get("ignore_merges") else model["vocab"].get(symbol)
    )


def _piece_starts(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset at which each piece starts.

    Pieces start at the beginning of a text, at whitespace after non-whitespace, and at punctuation
    after a letter. A single newline before a letter also forms its own piece.
    """
    is_start = np.frombuffer(bytearray(data.translate(_CAN_START_PIECE)), bool)
    candidates = np.flatnonzero(is_start)
    padded = np.frombuffer(b"  " + data + b" ", np.uint8)
    current = padded[2:][candidates]
    prev = padded[1:][candidates]
    prev2 = padded[candidates]
    is_multibyte = prev >= 0x80
    after_non_space = (prev > ord(" ")) & ~(is_multibyte & _IN_WIDE_SPACE.take(prev2))
    after_letter = _IS_LETTER.take(prev) | (prev2 == 0xC3) & _ENDS_LATIN_1_LETTER.take(
        prev
    )
    is_start[candidates] = np.where(current <= ord(" "), after_non_space, after_letter)
    line_starts = candidates[after_non_space & (current == ord("\n"))] + 1
    is_start[line_starts[_IS_LETTER[padded[2:][line_starts]]]] = True
    is_start[text_offsets[text_offsets < len(data)]] = True
    return np.flatnonzero(is_start)


def _byte_symbols() -> str:
    """Build the byte-level alphabet: visible bytes map to themselves, others to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return "".join(
        chr(byte) if is_visible[byte] else next(substitutes) for byte in range(256)
    )


_BYTE_SYMBOLS = _byte_symbols()
