"""Batch many small records into one row, to avoid shuffling a row per token.

Records are the columns of an int64 matrix with one row per field. A task groups them by `target`
and emits each group as one compressed message. Spark then shuffles these rows like any others.

With very many targets, the groups would shrink to single records. Routing then takes two or three
shuffles instead of one, each to a narrower range of targets, so that messages stay large.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from peerlake.llm.arrays import (
    lengths_to_offsets,
    scale,
    mix64,
    sort_with_indices,
    is_run_start,
)

MESSAGE_SCHEMA = "source bigint, target bigint, data binary"
# Maximum number of messages that one batch of records is split into.
FAN_OUT = 512

_COLUMNS = ["source", "target", "data"]


def pack(records: np.ndarray) -> bytes:
    """Serialise records as consecutive non-constant byte planes, which compress well."""
    records = np.ascontiguousarray(records, "<i8")
    num_fields, num_records = records.shape
    common_bits = np.bitwise_and.reduce(records, axis=1)
    is_varying = (np.bitwise_or.reduce(records, axis=1) ^ common_bits).view(
        np.uint8
    ) != 0
    planes = _to_byte_planes(records)[is_varying.reshape(num_fields, 8)]
    compressor = zstandard.ZstdCompressor(1).compressobj(size=planes.size)
    body = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    header = [
        np.array([num_fields, num_records], "<u4"),
        common_bits,
        np.packbits(is_varying),
    ]
    return b"".join([*header, *body, compressor.flush()])


def unpack(packed: pa.ChunkedArray, num_fields: int = 0) -> np.ndarray:
    """Deserialise and concatenate records. `num_fields` is only needed if `packed` may be empty."""
    payloads = packed.to_pylist()
    shapes = np.frombuffer(b"".join(data[:8] for data in payloads), "<u4").reshape(
        -1, 2
    )
    num_fields = int(shapes[0, 0]) if payloads else num_fields
    offsets = lengths_to_offsets(shapes[:, 1])
    records = np.empty((num_fields, offsets[-1]), "<i8")
    decompressor = zstandard.ZstdDecompressor()
    for data, (start, stop) in zip(payloads, pairwise(offsets.tolist())):
        records[:, start:stop] = np.frombuffer(data, "<i8", num_fields, 8)[:, None]
        is_varying = np.unpackbits(
            np.frombuffer(data, np.uint8, num_fields, 8 + 8 * num_fields)
        ).view(bool)
        body = np.frombuffer(
            decompressor.decompress(data[8 + 9 * num_fields :]), np.uint8
        )
        planes = body.reshape(is_varying.sum(), stop - start)
        _to_byte_planes(records)[is_varying.reshape(num_fields, 8), start:stop] = planes
    return records


def send(
    source: int, targets: np.ndarray, records: np.ndarray, num_targets: int
) -> pa.Table:
    """Pack records into `MESSAGE_SCHEMA` rows, for `relay` to route to their targets."""
    addressed_records = np.vstack([np.full(len(targets), source), targets, records])
    return _split_by_next_hop(
        source, addressed_records, num_targets, _spans(num_targets)[0]
    )


def relay(messages: DataFrame, num_targets: int) -> DataFrame:
    """Route messages through any intermediate shuffles until `target` is their destination."""

    def forward(df: DataFrame, span: int) -> DataFrame:
        return df.groupBy("target").applyInArrow(
            lambda key, group: _split_by_next_hop(
                key[0].as_py(), unpack(group["data"]), num_targets, span
            ),
            MESSAGE_SCHEMA,
        )

    for span in _spans(num_targets)[1:]:
        messages = forward(messages, span)
    return messages


def receive(
    messages: pa.Table, num_fields: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack messages into (sources, targets, records), sorted by source and then send order."""
    addressed_records = unpack(messages.sort_by("source")["data"], num_fields + 2)
    if (np.diff(addressed_records[0]) < 0).any():
        addressed_records = addressed_records.take(
            sort_with_indices(addressed_records[0])[1], axis=1
        )
    return addressed_records[0], addressed_records[1], addressed_records[2:]


def _to_byte_planes(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)


def _spans(num_targets: int) -> list[int]:
    """Return the number of targets that one message may cover in each shuffle."""
    num_shuffles = max(1, math.ceil(math.log(max(num_targets, 1), FAN_OUT)))
    fan_out = math.ceil(num_targets ** (1 / num_shuffles))
    return [fan_out**remaining for remaining in reversed(range(num_shuffles))]


def _split_by_next_hop(
    source: int, addressed_records: np.ndarray, num_targets: int, span: int
) -> pa.Table:
    next_hops = addressed_records[1]
    if span > 1:
        # Each range of `span` targets has `span` relays. Pick one by hashing the record.
        relay_offsets = scale(mix64(addressed_records.sum(keepdims=True)[0]), span)
        next_hops = scale(mix64(next_hops), num_targets) // span * span + relay_offsets
    next_hops, order = sort_with_indices(next_hops)
    starts = np.flatnonzero(is_run_start(next_hops))
    payloads = [
        pack(addressed_records.take(indices, axis=1))
        for indices in np.split(order, starts)[1:]
    ]
    sources = np.full(len(payloads), source)
    return pa.table(
        [sources, next_hops[starts], pa.array(payloads, pa.binary())], _COLUMNS
    )
