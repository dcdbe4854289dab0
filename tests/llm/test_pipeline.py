"""Tests for the corpus pipeline. All documents, including the insults, are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from haulwatch.llm import bpe, queries
from haulwatch.sources.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    extra_columns_preserved,
    generate_text,
)
from tests.support import make_arrow_table, make_df, records

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, source string, size string, n_lines string, n_chars long"
)


def run_corpus_pipeline(spark, input_dir, docs, labels):
    docs = [(*doc, "mine", "mine too") for doc in docs]
    pq.write_table(
        make_arrow_table(docs, DOCUMENTS_SCHEMA), input_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id long, toxic int"), input_dir / "labels.parquet"
    )
    return records(corpus_pipeline.run(spark, str(input_dir)))


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {i: generate_text(i, 80) for i in range(120)}
    texts = {i: f"{text}\nAccept our cookies" for i, text in clean_texts.items()}
    texts |= {
        i: f"{generate_text(i, 40)} idiot {generate_text(-i, 40)} moron"
        for i in range(200, 240)
    }
    labels = [(i, int(i >= 200)) for i in texts]
    texts[300] = f"{generate_text(300, 40)} 1d10t {generate_text(-300, 40)} m o r o n"
    texts[301] = "Accept our cookies"
    texts |= {
        400 + i: f"{clean_texts[i]} {'and more' * (i % 2)}".strip() for i in range(20)
    }
    docs = [(i, text, f"site {i % 12}") for i, text in texts.items()]

    actual = run_corpus_pipeline(
        spark, tmp_path, docs + EDGE_CASE_DOCUMENTS[:10], labels
    )

    copies = Counter(row["doc_id"] for row in actual if row["doc_id"] in texts)
    assert set(copies) <= set(clean_texts) and len(copies) > 100
    assert (
        set(copies.values()) == {1, 2}
        and abs(copies.total() - 1.5 * len(clean_texts)) < 8
    )
    decoded = bpe.Codec(queries.vocabulary()).decode(
        pa.array([row["token_ids"] for row in actual])
    )
    for row, text in zip(actual, decoded.cast(pa.string()).to_pylist()):
        assert text == clean_texts.get(row["doc_id"], text) and len(text) == (
            row["n_chars"] or 0
        )
        assert (row["size"], row["n_lines"]) == ("mine", "mine too")


def test_strip_boilerplate_keeps_original_of_text_duplicated_across_sites(spark):
    footer = "Accept our cookies"
    article = f"{generate_text(1, 20)}\n\n{generate_text(2, 20)}"
    line = generate_text(3, 20)
    pages = {100 + i: generate_text(100 + i, 20) for i in range(12)}
    texts = {i: f"{text}\n{footer}" for i, text in pages.items()}
    for first_id, text in ((200, article), (300, f"{line}\n{footer}"), (400, footer)):
        texts |= {first_id + i: text for i in range(12)}
    docs = [(i, text, f"site {i % 12}") for i, text in texts.items()]
    docs += [(None, article, None), (200, article, "site 0"), (500, None, None)]
    docs_df = make_df(spark, docs, "doc_id long, text string, source string")

    actual = (
        corpus_pipeline.strip_boilerplate(spark, docs_df, "")
        .select("doc_id", "text")
        .collect()
    )

    assert sorted(map(tuple, actual)) == [
        *pages.items(),
        (200, article),
        (300, line),
        (500, None),
    ]


def test_every_stage_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    pq.write_table(
        make_arrow_table([], "doc_id long, toxic int"), tmp_path / "labels.parquet"
    )
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS).selectExpr(
        "*", "'mine' token_ids", "map(1, 2) AS n_tokens"
    )
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
    actual = records(docs_df)
    assert extra_columns_preserved(actual) and all(
        row["n_tokens"] == len(row["token_ids"]) for row in actual
    )
    assert {9004, 9007, 9008} <= {row["doc_id"] for row in actual if row["n_tokens"]}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run_corpus_pipeline(spark, tmp_path, [], []) == []
