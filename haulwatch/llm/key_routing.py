"""Route corpus-wide key lookups between blocks and shards with bounded fan-out.

Each block sends its distinct keys and their counts to the shards that own them. The numbers of
blocks and shards both grow with the corpus, so one row per (block, shard) pair would scale
quadratically. Instead, a block addresses at most ``fan_out`` shard ranges. For each range, a
*relay* aggregates the requests of about ``fan_out`` blocks and forwards them to at most ``fan_out``
narrower ranges. Replies follow the same path in reverse. Each step produces at most about
``fan_out`` rows per block, and the shard that owns a hot key receives it only from the last relays.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from haulwatch.llm.ragged import pack, find_runs, unpack
from haulwatch.operators.sizing import shuffle_partitions

REQUEST_SCHEMA = "shard int, block long, is_target boolean, gaps binary, counts binary"
FAN_OUT = 256


@dataclass(frozen=True)
class KeyRouter:
    """Routes keys to at least ``n_shards`` shards. ``spread`` hashes keys to 32 uniform bits."""

    n_blocks: int
    n_shards: int
    spread: Callable[[np.ndarray], np.ndarray]
    fan_out: int = FAN_OUT

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    @cached_property
    def _n_ranges(self) -> list[int]:
        """Number of shard ranges at each step. Each step subdivides the previous step's ranges."""
        counts = [min(self.n_shards, self.fan_out)]
        while counts[-1] < self.n_shards:
            counts.append(
                counts[-1] * min(math.ceil(self.n_shards / counts[-1]), self.fan_out)
            )
        return counts

    @property
    def n_owners(self) -> int:
        return self._n_ranges[-1]

    def request(
        self,
        block: int,
        is_target: bool,
        keys: np.ndarray,
        counts: np.ndarray,
        step: int = 0,
    ) -> pa.RecordBatch:
        """Build the :data:`REQUEST_SCHEMA` rows for one block's distinct, ascending keys."""
        order, key_shards = self._arrange(keys, step)
        shards, offsets = find_runs(key_shards)
        keys = keys[order]
        deltas = np.diff(keys, prepend=0)
        deltas[offsets[:-1]] = keys[offsets[:-1]]
        return pa.record_batch(
            {
                "shard": shards.astype(np.int32),
                "block": np.full(len(shards), block),
                "is_target": np.full(len(shards), is_target),
                "gaps": pack(deltas, offsets),
                "counts": pack(counts[order], offsets),
            }
        )

    def places(self, keys: np.ndarray, step: int = 0) -> np.ndarray:
        """Return the position of each key's result in a block's replies, sorted by shard."""
        positions = np.empty(len(keys), np.int64)
        positions[self._arrange(keys, step)[0]] = np.arange(len(keys))
        return positions

    def ask(
        self,
        requests: DataFrame,
        handler: Callable[[pa.Table], pa.Table],
        value_cols: Sequence[str],
    ) -> DataFrame:
        """Apply ``handler`` to all the requests for each shard and route its replies back.

        A reply has its request's ``shard`` and ``block``, a ``tally``, and in each of
        ``value_cols`` a packed list with one number per key. Routing preserves the sum of the
        tallies. ``handler`` may leave all of the target's requests unanswered.
        """
        reply_schema = "shard int, block long, tally long, " + ", ".join(
            f"{name} binary" for name in value_cols
        )
        relay_groups, n_relays = [], self.n_blocks
        for step in range(1, len(self._n_ranges)):
            n_relays = max(math.ceil(n_relays / self.fan_out), 1)
            relay_expr = (
                f"2 * pmod(xxhash64(block), {n_relays}) + int(is_target) AS relay"
            )
            keyed = requests.selectExpr("*", "shard AS span", relay_expr)
            relay_groups.append(keyed.groupBy("span", "relay"))
            requests = relay_groups[-1].applyInArrow(
                self._forward(step), REQUEST_SCHEMA
            )
        shard_groups = requests.repartitionById(
            shuffle_partitions(requests), "shard"
        ).groupBy("shard")
        replies = shard_groups.applyInArrow(handler, reply_schema)
        for step in range(len(relay_groups), 0, -1):
            parent_range = expr(
                f"int(shard div {self._n_ranges[step] // self._n_ranges[step - 1]})"
            )
            reply_groups = replies.withColumn("asked_span", parent_range).groupBy(
                "asked_span", "block"
            )
            cogrouped = relay_groups[step - 1].cogroup(reply_groups)
            replies = cogrouped.applyInArrow(
                self._hand_back(step, value_cols), reply_schema
            )
        return replies

    def _arrange(self, keys: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        n = self._n_ranges[step]
        shards = (self.spread(keys) * np.uint64(n) >> np.uint64(32)).astype(
            np.min_scalar_type(n)
        )
        order = np.argsort(shards, kind="stable")
        return order, shards[order]

    def _forward(self, step: int) -> Callable[[pa.Table], pa.Table]:
        def forward_requests(requests: pa.Table) -> pa.Table:
            keys, key_indices, _ = read_keys(requests)
            counts = np.bincount(key_indices, unpack(requests["counts"])[0]).astype(
                np.int64
            )
            sender = (requests[name][0].as_py() for name in ("relay", "is_target"))
            return pa.Table.from_batches([self.request(*sender, keys, counts, step)])

        return forward_requests

    def _hand_back(self, step: int, value_cols: Sequence[str]) -> Callable:
        def route_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
            replies = replies.drop_columns("asked_span").sort_by("shard")
            if not replies.num_rows:
                return replies
            keys, key_indices, offsets = read_keys(requests)
            positions = self.places(keys, step)[key_indices]
            packed_columns = {
                name: pack(unpack(replies[name])[0][positions], offsets)
                for name in value_cols
            }
            return build_replies(
                requests, sum(replies["tally"].to_pylist()), **packed_columns
            )

        return route_replies


def read_keys(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode delta-encoded keys into distinct keys, inverse indices and row offsets."""
    deltas, offsets = unpack(requests["gaps"])
    deltas[offsets[1:-1]] -= np.add.reduceat(deltas, offsets[:-1])[:-1]
    return *np.unique(np.cumsum(deltas), return_inverse=True), offsets


def build_replies(
    requests: pa.Table, tally: int = 0, **packed_columns: pa.Array
) -> pa.Table:
    """Build one reply per request. Only the block with the lowest ID receives ``tally``."""
    blocks = requests["block"].to_numpy()
    tallies = np.where(blocks == blocks.min(initial=2**63 - 1), tally, 0)
    return pa.table(
        {
            "shard": requests["shard"],
            "block": blocks,
            "tally": tallies,
            **packed_columns,
        }
    )
