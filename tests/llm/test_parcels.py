import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from peerlake.llm.parcels import pack, receive, relay, send, unpack


@given(
    st.lists(arrays(np.int64, st.tuples(st.just(3), st.integers(0, 20))), max_size=3)
)
def test_pack_unpack_round_trip(matrices):
    packed = pa.chunked_array([list(map(pack, matrices))], pa.binary())
    assert np.array_equal(
        unpack(packed, 3), np.hstack([np.empty((3, 0), np.int64), *matrices])
    )


def test_relay_bounds_parcel_count_and_preserves_order(spark, with_relays):
    targets = np.random.default_rng(1).integers(60, size=(60, 500))
    sent = [
        send(source, target_ids, np.arange(500)[None], 60)
        for source, target_ids in enumerate(targets)
    ]
    relayed = relay(spark.createDataFrame(pa.concat_tables(sent)), 60).toArrow()
    assert max(map(len, sent)) <= 4 and len(relayed) <= 4 * 60
    for target in range(60):
        sources, _, (positions,) = receive(
            relayed.filter(pa.compute.field("target") == target), 1
        )
        assert np.array_equal([sources, positions], np.nonzero(targets == target))
