"""Group conversation turns into parts of bounded size.

Each input row is a turn with a ``conv_id``, a ``turn`` number, a ``role`` and a ``text``. Null
roles and texts are treated as empty strings, and all rows with a null id form one conversation.
Turns are ordered by ``turn`` (nulls first), with ties broken by role and text. Duplicate rows are
retained, and extra columns are ignored.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    floor,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
)

from haulwatch.functions.columns import Sql, aliased_columns
from haulwatch.llm.tasks import sanitized_text
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.ranking import with_running_total
from haulwatch.operators.sizing import fits_broadcast
from haulwatch.sources.workspace import materialize

# Number of turns per part. Every _BYTES_PER_LOAD bytes of a turn's text count as an extra turn.
PART_SIZE = 1024
_BYTES_PER_LOAD = 4 << 10

SORTED_TURNS_EXPR = "sort_array(collect_list(struct(turn, role, text)))"


class ConversationSplit(NamedTuple):
    """Conversations split by size and keyed by ``conversation``, a non-null struct.

    ``short`` holds the turn rows, each with its ``load``, of conversations that fit in one part.
    ``long`` holds the rest, with one row of ``turns`` for each ``part_no`` below ``n_parts``, or is
    ``None`` if there are no long conversations.
    """

    short: DataFrame
    long: DataFrame | None


def split_conversations(
    turns: DataFrame, part_size: int = PART_SIZE
) -> ConversationSplit:
    """Compute conversation sizes and split those too large for a single task into parts."""
    if part_size < 2:
        raise ValueError("part_size must be at least 2")
    load = least(
        1 + floor(octet_length(sanitized_text()) / _BYTES_PER_LOAD), lit(part_size)
    )
    normalized_df = turns.select(
        *aliased_columns(
            conversation="struct(bigint(conv_id) AS conv_id)",
            turn="bigint(turn)",
            role="make_valid_utf8(nvl(role, ''))",
            text=sanitized_text(),
            load=load,
        )
    )
    sizes = normalized_df.groupBy("conversation").agg(
        *aliased_columns(total="sum(load)")
    )
    long_keys = materialize(sizes.filter(f"total > {part_size}").drop("total"), "long")
    if long_keys.isEmpty():
        return ConversationSplit(normalized_df, None)
    can_broadcast = fits_broadcast(long_keys)
    short_df, long_df = (
        lookup_join(normalized_df, long_keys, ["conversation"], how, can_broadcast)
        for how in ("left_anti", "left_semi")
    )
    # Load is capped at part_size, so assigning turns by end offset leaves no gaps in part numbers.
    part_cols = aliased_columns(
        part_no=f"(before + load - 1) div {part_size}",
        n_parts=f"(total - 1) div {part_size} + 1",
    )
    cumulative_df = with_cumulative_load(
        long_df, "conversation", ["turn", "role", "text"]
    )
    return ConversationSplit(
        short_df,
        cumulative_df.groupBy("conversation", *part_cols).agg(
            *aliased_columns(turns=SORTED_TURNS_EXPR)
        ),
    )


def with_cumulative_load(
    df: DataFrame, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add each group's exclusive running sum of ``load`` (``before``) and its ``total``.

    The sums are computed over range partitions.
    """
    partitioned_df = materialize(
        # The unique row id lets even a large run of identical rows be split across partitions.
        df.withColumn("row_no", monotonically_increasing_id())
        .repartitionByRange(group_col, *order_cols, "row_no")
        .select(*df.columns, spark_partition_id().alias("range_no")),
        "ranges",
    )
    return with_running_total(
        partitioned_df, [group_col], "range_no", order_cols, "load"
    ).drop("range_no")


def merge_conversation_parts(
    parts: DataFrame,
    totals: dict[str, Sql],
    digests: dict[str, Sql],
    joined: dict[str, Sql] | None = None,
    separator: str = "",
) -> DataFrame:
    """Aggregate per-part expressions into one row per ``conv_id``, in ``part_no`` order.

    ``totals`` are summed and ``joined`` strings are concatenated. ``digests`` are the SHA-256 of
    the non-empty strings joined by ``separator``. Partial hashes can't be combined, so the parts of
    a long conversation are hashed incrementally and are never all held in memory at once.
    """
    joined = joined or {}
    sum_exprs = {name: f"bigint({expr})" for name, expr in totals.items()}
    digest_exprs = {
        name: f"if(n_parts = 1, sha2({expr}, 256), {expr})"
        for name, expr in digests.items()
    }
    part_values_df = materialize(
        parts.select(
            "conv_id",
            "part_no",
            "n_parts",
            *aliased_columns(**sum_exprs, **joined, **digest_exprs),
        ),
        "parts",
    )

    def merge_parts(conv_parts: Iterable[dict]) -> dict:
        sums, fragments = dict.fromkeys(totals, 0), {name: [] for name in joined}
        hashers = {name: hashlib.sha256() for name in digests}
        separators = dict.fromkeys(digests, "")
        for part in conv_parts:
            sums = {name: total + part[name] for name, total in sums.items()}
            for name, pieces in fragments.items():
                pieces.append(part[name])
            for name in filter(part.get, digests):
                hashers[name].update((separators[name] + part[name]).encode())
                separators[name] = separator
        texts = {name: "".join(pieces) for name, pieces in fragments.items()}
        return (
            sums
            | texts
            | {name: hasher.hexdigest() for name, hasher in hashers.items()}
        )

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, conv_parts in groupby(records(batches), itemgetter("conv_id")):
            values = {name: [value] for name, value in merge_parts(conv_parts).items()}
            yield pa.record_batch(
                {"conv_id": pa.array([conv_id], pa.int64()), **values}
            )

    single_part_df = part_values_df.filter("n_parts = 1").drop("part_no", "n_parts")
    multi_part_df = part_values_df.filter("n_parts > 1").repartition("conv_id")
    sorted_df = multi_part_df.sortWithinPartitions("conv_id", "part_no")
    return single_part_df.union(
        sorted_df.mapInArrow(merge_partition, single_part_df.schema)
    )


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Lazily yield each row of the Arrow batches as a Python dict."""
    return (row.as_py() for batch in batches for row in batch.to_struct_array())
