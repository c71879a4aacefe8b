"""A token id cache for short pieces of text, with vectorised batch lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from peerlake.llm.arrays import concat_ranges, scale, mix64
from peerlake.llm.words import split_at_offsets

_KEY_BYTES = 24
_KEY_WORDS = _KEY_BYTES // 8
_SLOT_DTYPE = np.dtype(
    [("key", np.int64, _KEY_WORDS), ("start", np.int32), ("count", np.int32)]
)
# Row n pads an n-byte key with 0xFF, which never occurs in UTF-8.
_PADDING_MASKS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.int64
)
_HASH_FACTORS = mix64(np.arange(1, _KEY_WORDS + 1)) | 1


class PieceCache:
    """A direct-mapped cache with a table of `size` bytes. A new piece evicts the one in its slot.

    Pieces are keyed by their raw bytes, so there are no false hits. Pieces too long for a key are
    encoded once per batch. The cache is cleared when its separate id buffer exceeds `size` bytes.
    """

    def __init__(self, size: int):
        self._size = size
        self._slots = np.empty(size // _SLOT_DTYPE.itemsize, _SLOT_DTYPE)
        self._clear()

    def ids_of(
        self,
        data: bytes,
        starts: np.ndarray,
        encode: Callable[[pa.Array], pa.ListArray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-piece token counts for `data` split at `starts`."""
        lengths = np.diff(starts, append=len(data))
        keys = _keys(data, starts, lengths)
        slot_indices = scale(keys @ _HASH_FACTORS, len(self._slots))
        entries = self._slots.take(slot_indices)
        key_mismatches = [
            entries["key"][:, word] != keys[:, word] for word in range(_KEY_WORDS)
        ]
        misses = np.flatnonzero(np.logical_or.reduce(key_mismatches))

        missed_pieces = split_at_offsets(data, starts).take(misses).dictionary_encode()
        encoded = encode(missed_pieces.dictionary.cast(pa.large_string()))
        offsets = encoded.offsets.to_numpy()
        codes = missed_pieces.indices.to_numpy()
        entries["key"][misses] = keys[misses]
        entries["start"][misses] = (
            self._append(encoded.values.to_numpy()) + offsets[codes]
        )
        entries["count"][misses] = np.diff(offsets)[codes]
        cacheable = misses[lengths[misses] < _KEY_BYTES]
        self._slots.put(slot_indices[cacheable], entries.take(cacheable))

        ids = self._ids[concat_ranges(entries["start"], entries["count"])]
        if self._ids.nbytes > self._size:
            self._clear()
        return ids, entries["count"]

    def _append(self, ids: np.ndarray) -> int:
        """Append the ids to the buffer, growing it if needed, and return their start offset."""
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.concatenate([self._ids[:start], ids])
        else:
            self._ids[start : self._used] = ids
        return start

    def _clear(self) -> None:
        self._slots["key"] = _PADDING_MASKS[0]
        self._ids, self._used = np.empty(self._size // 4, np.int32), 0


def _keys(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    windows = np.ndarray(
        len(data), f"V{_KEY_BYTES}", data + bytes(_KEY_BYTES), strides=1
    )
    keys = windows[starts].view(np.int64).reshape(-1, _KEY_WORDS)
    keys |= _PADDING_MASKS.take(lengths, axis=0, mode="clip")
    return keys
