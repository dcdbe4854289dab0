"""Build a cleaned, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes a Spark session, the previous stage's output, and the tables directory.
Every stage treats null text as empty, accepts text of any length, passes extra columns through,
and returns no rows for empty input; see :mod:`haulwatch.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from haulwatch.llm import bpe, queries
from haulwatch.llm.boilerplate import drop_boilerplate
from haulwatch.llm.jaccard_join import drop_near_duplicates
from haulwatch.llm.mixing import emit_copies, plan_mix
from haulwatch.llm.tasks import limit_arrow_batch_size
from haulwatch.llm.toxicity import drop_toxic, fit_toxicity
from haulwatch.sources.workspace import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic after their words are deobfuscated.

    Duplicate rows get the same score, so all are kept or all dropped. The threshold is inclusive.
    """
    limit_arrow_batch_size(spark)
    model = fit_toxicity(docs, queries.read_training_labels(spark, sf_dir))
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove cross-site boilerplate lines, drop documents left empty, and recompute ``n_chars``.

    If a text appears on many sites only because it was duplicated, the original is kept.
    """
    cleaned_df = drop_boilerplate(_pack_extra_columns(docs))
    return _unpack_extra_columns(cleaned_df, docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its target.

    Duplicate rows are sampled individually, and documents of equal size are ordered by a hash.
    """
    return _unpack_extra_columns(
        emit_copies(plan_mix(_pack_extra_columns(docs), **queries.MIX_CONFIG)), docs
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, overwriting those columns if present.

    Duplicate rows are each encoded, and null or empty text produces no tokens.
    """
    limit_arrow_batch_size(spark)
    # Upstream joins have filled the executor heaps, leaving less memory for Python workers.
    encoded_df = bpe.encode(docs, queries.vocabulary(), memo_bytes=64 << 20).drop(
        "text"
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each."""
    docs = queries.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name, replacing=docs)
    return docs


_INPUTS = ("doc_id", "text", "source")


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest other columns in a struct so they are not overwritten."""
    return docs.selectExpr(
        *_INPUTS, f"struct(* EXCEPT ({', '.join(_INPUTS[1:])})) AS others"
    )


def _unpack_extra_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    extras = col("others")
    return packed_df.select(
        *(c if c in _INPUTS else extras[c].alias(c) for c in original_df.columns)
    )
