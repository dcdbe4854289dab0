"""Remove boilerplate lines shared by many sites, using only DataFrame operations."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    min_by,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from haulwatch.functions.columns import unique_column_name
from haulwatch.llm.frames import with_lookup_columns
from haulwatch.operators.joins import lookup_join
from haulwatch.sources.workspace import materialize

# An estimate is trusted if it lies more than this many standard errors from the threshold.
_STD_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 10,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove from ``text`` every line that occurs on at least ``min_sites`` distinct sites.

    Adds ``n_lines`` (before removal) and ``n_removed``. Lines are split on line feeds and compared
    after trimming spaces, tabs and carriage returns. A line counts once per site, so duplicate
    rows have no effect. Blank lines are always kept. Rows with a null site count as a single site.
    No rows are dropped: null text stays null, and text containing only boilerplate becomes empty.
    """
    lines = materialize(line_occurrences(docs, site_col), "lines")
    return _remove_frequent_lines(docs, lines, min_sites, sketch_bits)


def drop_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 10,
    sketch_bits: int = 12,
) -> DataFrame:
    """Like :func:`remove_boilerplate`, but also drop rows that contain only boilerplate.

    A document duplicated across many sites is not necessarily boilerplate. So for each emptied
    text, the row with the smallest ``doc_id`` is re-evaluated with its duplicates excluded, and is
    kept if a non-blank line remains.
    """
    raw_text_col = unique_column_name("whole", docs)
    lines = materialize(line_occurrences(docs, site_col), "lines")
    with_raw_text = docs.withColumn(raw_text_col, col("text"))
    cleaned_docs = _remove_frequent_lines(with_raw_text, lines, min_sites, sketch_bits)
    is_emptied = expr(r"n_removed > 0 AND text NOT RLIKE r'\S'")
    emptied_docs = materialize(
        cleaned_docs.filter(is_emptied)
        .withColumn("text", col(raw_text_col))
        .drop(raw_text_col),
        "emptied",
    )
    canonical_docs = materialize(
        _deduplicate_by_text(emptied_docs, site_col), "originals"
    )
    canonical_lines = line_occurrences(canonical_docs, site_col)
    matching_lines = lookup_join(
        lines, canonical_lines.select("line").distinct(), ["line"], "left_semi"
    )
    emptied_keys = emptied_docs.select(_row_key().alias("key")).distinct()
    other_doc_lines = lookup_join(matching_lines, emptied_keys, ["key"], "left_anti")
    lines_to_recount = materialize(
        other_doc_lines.unionByName(canonical_lines), "lines"
    )
    reprocessed_docs = _remove_frequent_lines(
        canonical_docs, lines_to_recount, min_sites, sketch_bits
    )
    return cleaned_docs.drop(raw_text_col).union(reprocessed_docs).filter(~is_emptied)


def _deduplicate_by_text(docs: DataFrame, site_col: str) -> DataFrame:
    sort_key = struct(col("doc_id").isNull(), "doc_id", site_col)
    first_row = min_by(struct("*"), sort_key).alias("first")
    return docs.groupBy(md5("text")).agg(first_row).select("first.*")


def _remove_frequent_lines(
    docs: DataFrame, lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    boilerplate = materialize(
        find_frequent_lines(lines, min_sites, sketch_bits), "boilerplate"
    )
    removals = (
        lines.join(boilerplate, "line", "left_semi")
        .groupBy("key")
        .agg(collect_set("position").alias("positions"))
    )
    return with_lookup_columns(
        docs,
        _row_key(),
        removals,
        lambda matched: _line_removal_columns(matched.positions),
    )


def line_occurrences(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return each non-blank line's ``position`` and the hashes of its row, site and content."""
    trimmed_line = btrim("content", lit(" \t\r"))
    return (
        docs.select(_row_key().alias("key"), xxhash64(site_col).alias("site"), "text")
        .select("key", "site", posexplode(_split_lines()).alias("position", "content"))
        .filter(trimmed_line != "")
        .select("key", "site", "position", xxhash64(trimmed_line).alias("line"))
    )


def find_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return each ``line`` on at least ``min_sites`` sites, with ``n_sites`` and ``is_exact``.

    Each task shuffles one HyperLogLog sketch per line, regardless of how often the line occurs.
    Only lines whose merged estimate is near the threshold get an exact distinct count of sites.
    """
    margin = _STD_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits) * min_sites + 1
    estimates = materialize(
        lines.groupBy("line")
        .agg(hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites"))
        .filter(col("n_sites") >= min_sites - margin),
        "line-spread",
    )
    is_above_margin = col("n_sites") > min_sites + margin
    exact_counts = (
        lines.join(estimates.filter(~is_above_margin), "line", "left_semi")
        # Forcing a new shuffle here lets Spark split the skewed join partition of a hot line.
        .groupBy(struct("line", "site").alias("seen"))
        .agg(count("*"))
        .groupBy("seen.line")
        .agg(count("*").alias("n_sites"))
        .filter(col("n_sites") >= min_sites)
    )
    approx_counts = estimates.filter(is_above_margin).withColumn("is_exact", lit(False))
    return approx_counts.unionByName(exact_counts.withColumn("is_exact", lit(True)))


def _row_key() -> Column:
    """Hash the ID and text into a join key, so rows sharing a key have the same lines to remove."""
    return xxhash64("doc_id", "text")


def _split_lines() -> Column:
    return split("text", "\n")


def _line_removal_columns(positions: Column) -> dict[str, Column]:
    n_lines = when(col("text") != "", size(_split_lines())).otherwise(0)

    def join_remaining_lines(lines: Column) -> Column:
        retained_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(retained_positions, lambda position: lines[position]), "\n"
        )

    # Passing the lines as a lambda argument splits the text once, not once per line.
    cleaned_text = transform(array(_split_lines()), join_remaining_lines)[0]
    return {
        "text": when(positions.isNull(), col("text")).otherwise(cleaned_text),
        "n_lines": n_lines.cast("long"),
        "n_removed": coalesce(array_size(positions), lit(0)).cast("long"),
    }
