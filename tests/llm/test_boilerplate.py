import duckdb
import pytest

from haulwatch.llm import queries, queries_sql
from haulwatch.llm.boilerplate import (
    line_occurrences,
    remove_boilerplate,
    find_frequent_lines,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, extra_columns_preserved
from tests.support import assert_tables_equal, records, rows

PAGES = [
    (1, "Menu\nfirst\n\nFooter", "a"),
    (2, " Menu\t\r\nsecond\n\nMenu\nFooter", "b"),
    (3, "Menu", None),
    (4, "Footer\nFooter\n", "a"),
    (None, "Menu\nnameless", "a"),
    (5, "twice\nMenu", "a"),
    (5, "twice\nMenu", "a"),
]
EXPECTED_CLEANED_PAGES = [
    (None, "nameless", 2, 1),
    (1, "first\n\nFooter", 4, 1),
    (2, "second\n\nFooter", 5, 2),
    (3, "", 1, 1),
    (4, "Footer\nFooter\n", 3, 0),
    (5, "twice", 2, 1),
    (5, "twice", 2, 1),
]


@pytest.mark.parametrize("size", ["spark", "as_if_huge"])
def test_removes_only_lines_meeting_distinct_site_threshold(spark, request, size):
    request.getfixturevalue(size)
    cleaned_df = remove_boilerplate(documents(spark, PAGES), min_sites=3)
    assert (
        rows(cleaned_df.select("doc_id", "text", "n_lines", "n_removed"))
        == EXPECTED_CLEANED_PAGES
    )
    assert extra_columns_preserved(records(cleaned_df))
    assert "Python" not in cleaned_df._jdf.queryExecution().executedPlan().toString()


def test_edge_case_documents_are_unchanged(spark):
    long_doc = (1, "\n".join(f"{i}\nMenu" for i in range(20_000)), "a")
    docs_df = documents(spark, [*EDGE_CASE_DOCUMENTS, long_doc, (2, "Menu", "b")])
    expected_cleaned = [(1, "\n".join(map(str, range(20_000))), "a"), (2, "", "b")]
    cleaned_df = remove_boilerplate(docs_df, min_sites=2).drop("n_lines", "n_removed")
    assert_tables_equal(
        cleaned_df, documents(spark, EDGE_CASE_DOCUMENTS + expected_cleaned)
    )
    assert remove_boilerplate(documents(spark, [])).count() == 0


def test_low_precision_sketch_applies_threshold_exactly(spark):
    site_counts = [3, *range(290, 311), 900]
    pages = [
        (i, "\n".join(f"on {n}" for n in site_counts if i < n), f"site {i}")
        for i in range(900)
    ]
    lines_df = line_occurrences(documents(spark, pages))
    frequent_lines = find_frequent_lines(lines_df, 300, sketch_bits=7).collect()
    assert sorted(line.n_sites for line in frequent_lines if line.is_exact) == list(
        range(300, 311)
    )
    assert [line.n_sites for line in frequent_lines if not line.is_exact] == [
        pytest.approx(900, rel=0.3)
    ]


def test_sample_corpus_matches_duckdb(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/sf0.01/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.CROSS_SITE_LINE_DEDUP).to_arrow_table()
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_tables_equal(
        queries.cross_site_line_dedup(spark, data_dir / "sf0.01"), expected
    )
