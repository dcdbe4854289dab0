import numpy as np
import pyarrow as pa
import pytest

from haulwatch.llm.key_routing import (
    REQUEST_SCHEMA,
    KeyRouter,
    read_keys,
    build_replies,
)
from haulwatch.llm.ragged import pack, unpack

KEYS = np.arange(1024) << 22
FAN_OUT = 4


@pytest.mark.parametrize("n_blocks", [4, 16, 64])
def test_rows_per_block_and_per_owner_are_bounded_by_fan_out(spark, n_blocks):
    router = KeyRouter(n_blocks, n_blocks, lambda keys: keys.view(np.uint64), FAN_OUT)

    def emit_requests(batches):
        for block in (n for batch in batches for n in batch["id"].to_pylist()):
            yield router.request(block, False, KEYS, np.arange(len(KEYS)))

    def sum_counts(requests: pa.Table) -> pa.Table:
        assert requests.num_rows <= FAN_OUT
        keys, codes, offsets = read_keys(requests)
        totals = np.bincount(codes, unpack(requests["counts"])[0]).astype(np.int64)
        return build_replies(requests, len(keys), totals=pack(totals[codes], offsets))

    requests = spark.range(n_blocks, numPartitions=2).mapInArrow(
        emit_requests, REQUEST_SCHEMA
    )
    replies = (
        router.ask(requests, sum_counts, ["totals"]).orderBy("block", "shard").toArrow()
    )
    assert replies.num_rows == n_blocks * FAN_OUT
    assert sum(replies["tally"].to_pylist()) == len(KEYS)
    totals = unpack(replies["totals"])[0].reshape(n_blocks, -1)[:, router.places(KEYS)]
    assert (totals == n_blocks * np.arange(len(KEYS))).all()
