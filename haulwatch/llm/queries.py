"""Queries that run the operators on full tables and report results as metrics and digests."""

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    to_json,
    transform,
)

from haulwatch.llm import bpe
from haulwatch.llm.bm25 import Bm25Index
from haulwatch.llm.boilerplate import remove_boilerplate
from haulwatch.llm.chat_trees import (
    BUNDLE_SIZE,
    pack_conversations,
    unpack_conversations,
)
from haulwatch.llm.conversations import PART_SIZE, merge_conversation_parts
from haulwatch.llm.cross_entropy import cross_entropy_difference
from haulwatch.llm.importance import HashedNgrams, draw, fit_importance, weigh
from haulwatch.llm.jaccard_join import assign_jaccard_classes
from haulwatch.llm.licences import fit_licence_model, scan_licences
from haulwatch.llm.mixing import plan_mix, word_count
from haulwatch.llm.neighbours import nearest_neighbours
from haulwatch.llm.personal_data import find_personal_data, fit_span_model
from haulwatch.llm.repair import MEASURES, repair_conversations
from haulwatch.llm.toxicity import fit_toxicity, score_toxicity
from haulwatch.operators.joins import lookup_join
from haulwatch.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7
MIX_CONFIG = {"weights": (5, 2, 1), "volume": 1.5, "max_epochs": 2}


def read(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual BPE ranks from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def is_held_out() -> Column:
    """Return whether a document is in the held-out test split (one third of the corpus)."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "labels").filter(~is_held_out())


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return bpe.round_trip(read(spark, tables_dir), vocabulary()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference; lower is closer to the high-quality set."""
    docs = read(spark, tables_dir).select("doc_id", "text")
    good_ids = (
        read_training_labels(spark, tables_dir).filter("quality = 1").select("doc_id")
    )
    return cross_entropy_difference(
        docs, lookup_join(docs, good_ids, ["doc_id"], "left_semi")
    )


def cross_site_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more sources, and count the removals per document."""
    cleaned = remove_boilerplate(read(spark, tables_dir))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return counts and a digest of each document's base PII spans, plus all spans as a string."""
    docs = read(spark, tables_dir)
    base_spans = F.filter("spans", lambda span: span.is_base)

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return find_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *(
            count_base_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's cluster and near-duplicate count (5-word shingles, Jaccard >= 0.8)."""
    return assign_jaccard_classes(read(spark, tables_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's licence family, with its candidate notice paragraphs as JSON."""
    docs = read(spark, tables_dir)
    return scan_licences(docs, fit_licence_model(docs)).select(
        "doc_id",
        "licence",
        size(F.filter("notices", lambda notice: notice.confirmed)).alias("n_confirmed"),
        to_json("notices").alias("notices"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read(spark, tables_dir)
    return score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, tables_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def bm25_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten BM25 hits for every hundredth document's text, including self-matches."""
    docs = read(spark, tables_dir)
    queries = docs.filter("doc_id % 100 = 0").selectExpr("doc_id AS query_id", "text")
    return Bm25Index.build(docs).search(queries)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding, excluding self-matches."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, across all its copies."""
    doc_sizes = read(spark, tables_dir).select(
        "doc_id", "source", word_count().alias("size")
    )
    return plan_mix(doc_sizes, size=col("size"), **MIX_CONFIG).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight documents by similarity to ``benchmark`` and rank those in the 10% sample."""
    docs = read(spark, tables_dir)
    target = read(spark, tables_dir, "benchmark")
    model = fit_importance(docs, target, HashedNgrams(shortest=1, longest=1))
    weighted = weigh(docs.select("doc_id", "text"), model).drop("text")
    sampled = draw(weighted, percent=10, min_words=20, seed=2024)
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")


def repair_report(
    turns: DataFrame, expected: DataFrame, part_size: int = PART_SIZE
) -> DataFrame:
    """Report the defects, edits and repaired-text digest for each ``conv_id`` in ``expected``.

    A conversation with no turns gets zero defects and the digest of the empty string.
    """
    transcript_expr = (
        r"array_join(transform(turns, t -> concat(t.role, ':', t.text)), '\n')"
    )
    report = merge_conversation_parts(
        repair_conversations(turns, part_size=part_size),
        totals={name: name for name in MEASURES},
        joined={"audit": "audit"},
        digests={"repaired_sha256": transcript_expr},
        separator="\n",
    )
    ids = expected.select(col("conv_id").cast("long").alias("id")).distinct()
    defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (
        ids.join(report, col("id").eqNullSafe(col("conv_id")), "left")
        .selectExpr("id AS conv_id", *MEASURES, *defaults)
        .fillna(dict.fromkeys(MEASURES, 0) | defaults)
    )


def chat_round_trip(turns: DataFrame, part_size: int = BUNDLE_SIZE) -> DataFrame:
    """Pack and unpack all conversations, then compute digests of their turns and loss text."""
    ranks = vocabulary()
    transcript_expr = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return merge_conversation_parts(
        unpack_conversations(
            pack_conversations(turns, ranks, part_size=part_size), ranks
        ),
        totals={
            "n_turns": "size(turns)",
            "loss_chars": "length(loss_text)",
            "formatted_chars": "length(formatted)",
        },
        digests={"turns_sha256": transcript_expr, "loss_sha256": "loss_text"},
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
