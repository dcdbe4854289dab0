"""Jaccard similarity self-join on word n-grams, using a MinHash LSH forest.

Identical texts are deduplicated first. The search then starts at the leaves of the tries. Texts in
the same bucket (trie node) are compared exactly. The search is repeated with a shorter prefix,
comparing only new candidates, so that even pairs right at the threshold meet the target recall.

Candidate pairs are never materialized as rows. Texts that share buckets are grouped into *chunks*
of bounded size. Each pair of chunks with a common bucket forms a *tile*, which receives only the
texts in those common buckets. A tile returns one row per linked text, with its link count and an
edge that preserves the connectivity of its class.

A large group of near-duplicates (a *crowd*) would need a quadratic number of tiles, so each of its
texts is first compared with a pivot. Texts close enough to the pivot are guaranteed to form a
clique (the *core*), whose links are counted without pairwise comparison. Only the remaining pairs
need tiles, and only at the leaf level.
"""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    unhex,
    when,
    xxhash64,
)

from haulwatch.functions.columns import aliased_columns, unique_column_name
from haulwatch.llm.frames import with_lookup_columns
from haulwatch.llm.minhash import (
    DIGIT_DTYPE,
    MinHashForest,
    SortedTries,
    jaccard,
    least_connected,
)
from haulwatch.llm.tasks import text_blocks, sanitized_text
from haulwatch.operators.graphs import connected_components
from haulwatch.operators.joins import many_to_many_join, lookup_join
from haulwatch.operators.sizing import shuffle_partitions
from haulwatch.sources.workspace import materialize

# A text adds one extra unit of load to its chunk for every this many bytes.
_BYTES_PER_LOAD = 16 << 10
# Small blocks keep the shingles in the CPU cache while they are hashed repeatedly.
_SIGNING_BYTES = 512 << 10
_FINDING_SCHEMA = "text_no long, root long, n_links long"


def assign_jaccard_classes(
    docs: DataFrame, forest: MinHashForest = MinHashForest(), chunk_size: int = 256
) -> DataFrame:
    """Add ``class_id`` and ``n_links``, the number of other rows each row is linked to.

    A class is a connected component of linked rows, identified by its minimum ``doc_id`` (null if
    it has none). Rows with identical text are always linked, including duplicate rows.
    A text shorter than one shingle is linked only to texts with the same words, so all null, empty
    and blank texts form one class. Empty input returns no rows. ``chunk_size`` affects only how
    the work is partitioned, not the result.
    """
    return with_lookup_columns(
        docs,
        _fingerprint(),
        _find_linked_texts(docs, forest, chunk_size),
        lambda match: {
            "class_id": coalesce(match.class_id, col("doc_id")),
            "n_links": coalesce(match.n_links, lit(0)),
        },
    )


def drop_near_duplicates(
    docs: DataFrame, forest: MinHashForest = MinHashForest(), chunk_size: int = 256
) -> DataFrame:
    """Keep one row with the minimum ``doc_id`` per class (see :func:`assign_jaccard_classes`)."""
    leader_col = unique_column_name("leads", docs)
    key_col = unique_column_name("key", docs)

    def mark_leaders(match: Column) -> dict[str, Column]:
        has_min_id = match.class_id.eqNullSafe(col("doc_id"))
        return {leader_col: when(match.isNotNull(), match.leads & has_min_id)}

    linked = _find_linked_texts(docs, forest, chunk_size)
    marked = with_lookup_columns(docs, _fingerprint(), linked, mark_leaders)
    leaders = (
        marked.filter(col(leader_col))
        .withColumn(key_col, _fingerprint())
        .dropDuplicates([key_col])
    )
    return (
        marked.filter(col(leader_col).isNull())
        .union(leaders.drop(key_col))
        .drop(leader_col)
    )


def _fingerprint() -> Column:
    return unhex(md5(sanitized_text()))


def _find_linked_texts(
    docs: DataFrame, forest: MinHashForest, chunk_size: int
) -> DataFrame:
    """Return ``key``, ``class_id``, ``n_links`` and the leader flag ``leads`` per linked text."""
    texts = materialize(_distinct_text_signatures(docs, forest), "texts")
    links = _search_bottom_up(docs, texts, forest, chunk_size)
    components = connected_components(links.selectExpr("text_no AS a", "root AS b"))
    partial_dfs = [
        texts.selectExpr("text_no", "key", "first_id", "copies - 1 AS n_links"),
        links.select("text_no", "n_links"),
        components.withColumnRenamed("node", "text_no"),
    ]
    members = materialize(
        functools.reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_dfs
        )
        .groupBy("text_no")
        .agg(
            *aliased_columns(
                key="max(key)",
                first_id="max(first_id)",
                n_links="sum(n_links)",
                component="nvl(max(component), text_no)",
            )
        )
        .filter("n_links > 0"),
        "members",
    )
    leaders = members.groupBy("component").agg(
        *aliased_columns(
            leader="min(struct(first_id IS NULL AS unnamed, first_id, key))"
        )
    )
    return members.join(materialize(leaders, "leaders"), "component").select(
        "key",
        "n_links",
        *aliased_columns(class_id="leader.first_id", leads="key = leader.key"),
    )


def _distinct_text_signatures(docs: DataFrame, forest: MinHashForest) -> DataFrame:
    def compute_signatures(batches):
        for block in text_blocks(batches, _SIGNING_BYTES):
            signatures = forest.signatures(*forest.shingles(block["text"]))
            packed = pa.array([signature.tobytes() for signature in signatures])
            yield block.drop_columns("text").append_column("signature", packed)

    load = 1 + floor(octet_length(sanitized_text()) / _BYTES_PER_LOAD)
    keyed_docs = docs.select(
        "doc_id", *aliased_columns(key=_fingerprint(), load=load, text=sanitized_text())
    )
    return (
        keyed_docs.mapInArrow(
            compute_signatures,
            keyed_docs.drop("text").schema.add("signature", "binary"),
        )
        .groupBy("key", "load", "signature")
        .agg(*aliased_columns(copies="count(*)", first_id="min(doc_id)"))
        .withColumn("text_no", monotonically_increasing_id())
    )


def _search_bottom_up(
    docs: DataFrame, texts: DataFrame, forest: MinHashForest, chunk_size: int
) -> DataFrame:
    """Find links from the leaves up to the prefix length that meets the target recall."""

    def search_level(
        bucketed: DataFrame, text_lookup: DataFrame, prefix: int, searched: int
    ) -> DataFrame:
        tiles = _replicate_to_tiles(bucketed, chunk_size).join(text_lookup, "text_no")
        return materialize(_verify(tiles, forest, prefix, searched), "findings")

    def join_pivot_groups(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, pivot_groups.drop("copies"), ["text_no"], "left")
        return joined.withColumns(
            {name: coalesce(name, "text_no") for name in ("crowd", "core")}
        )

    # Texts with the same ``met`` value have already been compared with each other. Texts with the
    # same ``settled`` value don't need to be compared in a tile.
    uncompared = texts.withColumn("met", col("text_no"))
    leaves = materialize(_assign_buckets(uncompared, forest, forest.depth), "placed")
    text_lookup = materialize(_lookup_texts(leaves, docs), "wordings")
    pivot_groups = materialize(
        _group_by_pivot(leaves, text_lookup, forest, chunk_size), "crowds"
    )
    # Treat each pivot group as an extra bucket, so that all its pairs are handled at this level.
    leaves = join_pivot_groups(leaves).withColumns(
        {
            "nodes": expr("if(crowd = text_no, nodes, array_append(nodes, crowd))"),
            "met": expr("if(crowd = text_no, met, crowd)"),
            "settled": col("core"),
        }
    )
    leaf_links = search_level(
        leaves, join_pivot_groups(text_lookup), forest.depth, forest.depth + 1
    )
    links = leaf_links.union(_core_links(pivot_groups))
    prefix = forest.prefix_for_recall()
    if prefix == forest.depth:
        return links
    marked = lookup_join(texts, leaves.select("text_no", "met"), ["text_no"], "left")
    prefix_inputs = marked.withColumn("met", coalesce("met", "text_no"))
    prefix_buckets = materialize(
        _assign_buckets(prefix_inputs, forest, prefix), "placed"
    )
    bucketed = join_pivot_groups(prefix_buckets).withColumn("settled", col("crowd"))
    return links.union(
        search_level(
            bucketed,
            join_pivot_groups(_lookup_texts(prefix_buckets, docs)),
            prefix,
            forest.depth,
        )
    )


def _assign_buckets(texts: DataFrame, forest: MinHashForest, prefix: int) -> DataFrame:
    """Return the texts that have new candidates at this level, with shared buckets in ``nodes``.

    ``home`` is the minimum ``text_no`` in those buckets, and ``met`` is the most loaded bucket.
    """
    path_bytes = forest.depth * DIGIT_DTYPE.itemsize
    prefix_bytes = prefix * DIGIT_DTYPE.itemsize
    bucket_expr = (
        f"xxhash64(tree, substring(signature, tree * {path_bytes} + 1, {prefix_bytes}))"
    )
    entries = texts.selectExpr(
        "*", f"explode(sequence(0, {forest.n_trees - 1})) AS tree"
    ).select(
        "text_no", "key", "copies", "load", "met", *aliased_columns(node=bucket_expr)
    )
    candidate_buckets = (
        entries.groupBy("node")
        .agg(
            *aliased_columns(
                first="min(text_no)", fill="sum(load)", is_open="min(met) != max(met)"
            )
        )
        .filter("is_open")
        .drop("is_open")
    )
    return (
        lookup_join(entries.drop("met"), candidate_buckets, ["node"])
        .groupBy("text_no", "key", "copies", "load")
        .agg(
            *aliased_columns(
                home="min(first)",
                met="max(struct(fill, node)).node",
                nodes="collect_list(node)",
            )
        )
    )


def _salt_skewed_buckets(bucketed: DataFrame, chunk_size: int) -> DataFrame:
    """Add ``part``, a salt that splits oversized ``home`` groups into chunks (null otherwise)."""
    sizes = bucketed.groupBy("home").agg(
        *aliased_columns(n_parts=f"ceil(sum(load) / {chunk_size})")
    )
    skewed = materialize(sizes.filter("n_parts > 1"), "crowded")
    joined = lookup_join(bucketed, skewed, ["home"], "left")
    return joined.withColumn("part", expr("pmod(xxhash64(text_no), n_parts)"))


def _group_by_pivot(
    bucketed: DataFrame, text_lookup: DataFrame, forest: MinHashForest, chunk_size: int
) -> DataFrame:
    """Assign each text in an oversized ``home`` group to a pivot group, ``crowd``.

    ``core`` equals ``crowd`` for texts in the group's core, and is null otherwise. The pivot of a
    ``home`` is computed from one of its chunks. The choice of pivot affects the size of the core
    but not the links. ``home`` groups with the same pivot are merged into one pivot group.
    """

    def find_pivot(chunk: pa.Table) -> pa.Table:
        pivot = forest.pivot(chunk["text"].combine_chunks())
        return pa.table({"home": chunk["home"][:1], "pivot": [pivot.tobytes()]})

    def mark_core_members(batches):
        for block in text_blocks(batches):
            shingles, offsets = forest.shingles(block["text"])
            pivots = (
                np.frombuffer(pivot, np.uint64) for pivot in block["pivot"].to_pylist()
            )
            in_core = list(
                map(forest.is_core, np.split(shingles, offsets[1:-1]), pivots)
            )
            members = block.select(["text_no", "copies", "crowd"])
            yield members.append_column(
                "core", pc.if_else(in_core, block["crowd"], None)
            )

    skewed = _salt_skewed_buckets(bucketed, chunk_size).filter("part IS NOT NULL")
    members = skewed.select("text_no", "home", "part").join(text_lookup, "text_no")
    first_chunks = members.filter("part = 0").groupBy("home")
    pivots = first_chunks.applyInArrow(find_pivot, "home long, pivot binary")
    pivots = materialize(pivots.filter("length(pivot) > 0"), "pivots")
    # A pivot is as large as a text, so replicate it to each chunk instead of broadcasting it.
    chunks = skewed.select("home", "part").distinct().join(pivots.hint("merge"), "home")
    return (
        members.join(chunks.hint("merge"), ["home", "part"])
        .withColumn("crowd", xxhash64("pivot"))
        .mapInArrow(
            mark_core_members, "text_no long, copies long, crowd long, core long"
        )
    )


def _core_links(pivot_groups: DataFrame) -> DataFrame:
    """Return the root and link count of each core member, treating every core as a clique."""
    members = pivot_groups.filter("core IS NOT NULL")
    cores = members.groupBy("core").agg(
        *aliased_columns(root="min(text_no)", n_rows="sum(copies)")
    )
    return lookup_join(members, cores, ["core"]).selectExpr(
        "text_no", "root", "n_rows - copies"
    )


def _replicate_to_tiles(bucketed: DataFrame, chunk_size: int) -> DataFrame:
    """Replicate each text to every tile (``low``, ``high``) in which it has candidates.

    Texts with the same ``home`` form one chunk, or several if the group is oversized. Texts that
    share a ``settled`` value (a ``camp``) get their own chunks, which aren't paired with each other.
    """
    labelled = bucketed.selectExpr("*", "nullif(settled, text_no) AS camp")
    bucket_chunks = materialize(
        _salt_skewed_buckets(
            labelled.withColumn("home", coalesce("camp", "home")), chunk_size
        )
        .selectExpr(
            "text_no", "camp", "xxhash64(home, part) AS chunk", "explode(nodes) AS node"
        )
        .groupBy("node", "camp", "chunk")
        .agg(*aliased_columns(members="collect_list(text_no)")),
        "cells",
    )
    right_chunks = bucket_chunks.selectExpr(
        "node", "struct(camp) AS other_camp", "chunk AS other"
    )
    right_keys = right_chunks.select("node", "other_camp").distinct()
    left_chunks = bucket_chunks.join(right_keys, "node").filter(
        "(camp = other_camp.camp) IS NOT TRUE"
    )
    return (
        many_to_many_join(left_chunks, right_chunks, ["node", "other_camp"], "chunk")
        .groupBy("chunk", "other")
        .agg(*aliased_columns(members="array_distinct(flatten(collect_list(members)))"))
        .selectExpr(
            "least(chunk, other) AS low",
            "greatest(chunk, other) AS high",
            "chunk <= other AS is_left",
            "explode(members) AS text_no",
        )
    )


def _lookup_texts(bucketed: DataFrame, docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select(
        *aliased_columns(key=_fingerprint(), text=sanitized_text())
    )
    matched = lookup_join(
        keyed_docs, bucketed.select("key", "text_no", "copies"), ["key"]
    )
    return matched.drop("key").dropDuplicates(["text_no"])


def _verify(
    tiles: DataFrame, forest: MinHashForest, prefix: int, searched: int
) -> DataFrame:
    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile.sort_by("text_no"), forest, prefix, searched)

    repartitioned = tiles.repartition(shuffle_partitions(tiles), "low", "high")
    return repartitioned.groupBy("low", "high").applyInArrow(compare, _FINDING_SCHEMA)


def _compare_tile(
    tile: pa.Table, forest: MinHashForest, prefix: int, searched: int
) -> pa.Table:
    """Verify the pairs whose longest common prefix has a length in [``prefix``, ``searched``).

    Pairs in the same pivot group are treated as sharing a leaf. Pairs in the same core are skipped.
    """
    text_ids, copies, is_left = (
        tile[name].to_numpy() for name in ("text_no", "copies", "is_left")
    )
    left = np.flatnonzero(is_left)
    right = left if is_left.all() else np.flatnonzero(~is_left)
    same_pivot_group, same_core = (
        np.equal.outer(*(tile[name].to_numpy()[side] for side in (left, right)))
        for name in ("crowd", "core")
    )
    shingles = forest.shingles(tile["text"].combine_chunks())
    tries = SortedTries(forest.signatures(*shingles))
    matched = tries.matching(prefix, left, right) & ~tries.matching(
        searched, left, right
    )
    candidates = np.where(
        same_pivot_group, ~same_core & (prefix == forest.depth), matched
    )
    if right is left:
        candidates &= left[:, None] < right
    similarities = jaccard(*shingles, left, right)
    i, j = np.nonzero(candidates & (similarities >= forest.threshold))

    src = np.append(left[i], right[j])
    dst = np.append(right[j], left[i])
    links = {
        "text_no": text_ids,
        "root": text_ids[least_connected(len(text_ids), src, dst)],
        "n_links": np.bincount(src, copies[dst], len(text_ids)).astype(np.int64),
    }
    return pa.table(
        {name: column[links["n_links"] > 0] for name, column in links.items()}
    )
