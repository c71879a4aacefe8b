"""A byte-level model that distributes out-of-vocabulary probability over all possible spellings.

A word is generated byte by byte until an end-of-word marker. Each character class's probability is
its frequency in the training texts, and bytes within a class are uniformly distributed.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from peerlake.llm.arrays import lengths_to_parent_indices
from peerlake.llm.words import WHITESPACE_TRANSLATION, to_utf8_buffer

# Letters, digits, other ASCII bytes, UTF-8 continuation bytes and UTF-8 leading bytes.
NUM_CHAR_CLASSES = 5

_BYTES = np.arange(256)
_BYTE_TO_CLASS = np.select(
    [
        np.isin(_BYTES, list(b"abcdefghijklmnopqrstuvwxyz")),
        np.isin(_BYTES, list(b"0123456789")),
    ],
    [0, 1],
    np.digitize(_BYTES, [0x80, 0xC0]) + 2,
)
_CLASS_SIZES = np.bincount(
    _BYTE_TO_CLASS[list(set(WHITESPACE_TRANSLATION) - set(b" "))]
)
_SHAPE_BITS = 12
_SHIFTS = _SHAPE_BITS * np.arange(NUM_CHAR_CLASSES)[:, None]


class Spelling(NamedTuple):
    """Log10 probability terms for one byte of each character class, and for the end of a word."""

    per_byte: Sequence[float] = (0.0,) * NUM_CHAR_CLASSES
    per_word: float = 0.0

    @classmethod
    def learned(cls, num_words: int, class_totals: Sequence[int]) -> "Spelling":
        """Fit with add-one smoothing, normalized so that all non-empty spellings sum to 1."""
        counts = np.array([*class_totals, num_words], float) + 1
        *class_probs, end_prob = counts / counts.sum()
        return cls(
            np.log10(class_probs / _CLASS_SIZES).tolist(),
            float(np.log10(end_prob / (1 - end_prob))),
        )

    def without(self, known_mass: float) -> "Spelling":
        """Return the model renormalized to exclude the probability mass of in-vocabulary words."""
        return self._replace(per_word=self.per_word - float(np.log10(1 - known_mass)))

    def scores(self, class_counts: np.ndarray) -> np.ndarray:
        return np.array(self.per_byte) @ class_counts + self.per_word

    def mass(self, shapes: np.ndarray) -> float:
        """Return the total probability of the given words, excluding the end token (shape 0)."""
        class_counts = shapes[shapes > 0] >> _SHIFTS & ((1 << _SHAPE_BITS) - 1)
        return float(np.sum(10.0 ** self.scores(class_counts)))


def byte_kinds(words: pa.Array) -> np.ndarray:
    """Return a matrix of byte counts, indexed by character class and word."""
    data, offsets = to_utf8_buffer(words)
    flat_indices = _BYTE_TO_CLASS[np.frombuffer(data, np.uint8)] * len(
        words
    ) + lengths_to_parent_indices(np.diff(offsets))
    return np.bincount(flat_indices, minlength=NUM_CHAR_CLASSES * len(words)).reshape(
        NUM_CHAR_CLASSES, len(words)
    )


def encode_word_shapes(class_counts: np.ndarray) -> np.ndarray:
    """Bit-pack each word's counts. Clipping only affects words whose probability underflows."""
    return (class_counts.clip(max=(1 << _SHAPE_BITS) - 1) << _SHIFTS).sum(axis=0)
