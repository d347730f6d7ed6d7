"""Test the built-in queries and the pipeline on the sample tables, plus pipeline edge cases."""

import html
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from casetrail.llm import queries, sql
from casetrail.llm.tables import read_texts
from casetrail.sources.scratch import materialize
from casetrail.sources.tables import read_table, table_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    prose,
    add_clashing_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def corpus_dir(data_dir) -> str:
    """Return the smallest dataset directory with enough labels for training."""
    return str(Path(data_dir).with_name("sf0.01"))


def table(directory: str, name: str) -> list[dict]:
    return pq.read_table(table_path(directory, name)).to_pylist()


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.url_verdicts, sql.URL_VERDICTS),
        (queries.common_lines, sql.COMMON_LINES),
    ],
    ids=["url_verdicts", "common_lines"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, definition):
    connection = duckdb.connect()
    for name in ("pages", "documents"):
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(corpus_dir, name)}'"
        )
    result = query(spark, corpus_dir)
    expected = connection.sql(definition)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize(
    ("query", "column", "rare_label"),
    [(queries.quality_scores, "quality", 0), (queries.toxicity_scores, "toxic", 1)],
)
def test_classifier_precision_and_recall_on_holdout(
    spark, data_dir, query, column, rare_label
):
    dataset_dir = str(Path(data_dir).with_name("sf0.1"))
    rows = query(spark, dataset_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    labels = {label["doc_id"]: label[column] for label in table(dataset_dir, "labels")}
    holdout_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    predicted_ids = {row.doc_id for row in holdout_rows if row.predicted == rare_label}
    expected_ids = {
        row.doc_id for row in holdout_rows if labels[row.doc_id] == rare_label
    }
    assert len(predicted_ids & expected_ids) > 0.9 * max(
        len(predicted_ids), len(expected_ids)
    )


def test_small_file_is_repartitioned_across_cores_without_losing_rows(
    spark, corpus_dir
):
    source_df = read_table(spark, corpus_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    repartitioned_df = read_texts(spark, corpus_dir, task_bytes=1)
    assert len(repartitioned_df.inputFiles()) == (cores if cores > 2 else 1)
    assert_same_rows(repartitioned_df, source_df)
    assert (
        read_texts(spark, corpus_dir, task_bytes=1 << 30).inputFiles()
        == source_df.inputFiles()
    )


def test_main_texts_extracts_article_blocks(spark, corpus_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )

    texts = [
        (p["page_id"], p["url"], extract_article(p["html"]))
        for p in table(corpus_dir, "pages")
    ]
    actual = queries.main_texts(spark, corpus_dir).select(
        "page_id", "url", "text", "n_chars"
    )
    assert_same_rows(actual, [(*row, len(row[2])) for row in texts])


def test_each_stage_removes_expected_content_and_handles_edge_cases(spark, corpus_dir):
    text_by_id = {doc["doc_id"]: doc["text"] for doc in table(corpus_dir, "documents")}
    quality = {
        label["doc_id"]: label["quality"] for label in table(corpus_dir, "labels")
    }
    high_quality = [text_by_id[doc_id] for doc_id, label in quality.items() if label]
    new_texts = [
        " ".join(reversed(" ".join(high_quality[n : n + 10]).split()))
        for n in (0, 10, 20)
    ]
    benchmark_text = " ".join(table(corpus_dir, "benchmark")[0]["text"].split())
    repeated_line = "A line of all copies."
    injected = {
        2000: f"{new_texts[0]} {benchmark_text}",
        2001: new_texts[1],
        2002: f"{new_texts[1]} More.",
        **dict.fromkeys(range(2010, 2030), f"{new_texts[2]}\n{repeated_line}"),
    }
    edge_cases = [
        (None if doc_id is None else doc_id + 3000, text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    extra_docs = spark.createDataFrame(
        [*injected.items(), *edge_cases], "doc_id bigint, text string"
    )
    docs = read_table(spark, corpus_dir, "documents").unionByName(
        extra_docs, allowMissingColumns=True
    )

    docs = add_clashing_columns(docs)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, corpus_dir))
        assert result.dtypes == docs.dtypes
        docs = result
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
    filtered, line_deduped, deduped, decontaminated = stage_outputs

    misclassified = [
        doc_id for doc_id, label in quality.items() if (doc_id in filtered) != label
    ]
    assert len(misclassified) < 0.02 * len(quality)
    assert line_deduped.keys() == filtered.keys() and [
        n for n in line_deduped if repeated_line in line_deduped[n]
    ] == [2010]
    assert len(set(deduped.values())) == len(deduped) > 0.85 * len(line_deduped)
    assert [*filter(deduped.get, injected)] == [2000, 2001, 2010]
    assert [*filter(decontaminated.get, injected)] == [2001, 2010] and len(
        decontaminated
    ) > 0.95 * len(deduped)
    assert docs.where(length("text") != col("n_chars")).isEmpty()
    encoded = corpus_pipeline.encode(spark, docs, corpus_dir)
    assert_same_rows(
        encoded.select("doc_id", "round_trip"), docs.selectExpr("doc_id", "true")
    )


def test_rows_with_duplicate_ids_are_filtered_independently(spark, corpus_dir):
    benchmark_text = table(corpus_dir, "benchmark")[0]["text"]
    retained_rows = [
        (1, prose(1)),
        (None, prose(2)),
        (None, prose(3)),
        (5, prose(4)),
        (6, None),
    ]
    dropped_rows = [(1, prose(1)), (5, prose(1)), (None, benchmark_text), (7, "")]
    docs = make_documents(spark, retained_rows + dropped_rows)
    for stage in (
        corpus_pipeline.remove_near_duplicates,
        corpus_pipeline.remove_contaminated,
    ):
        docs = materialize(stage(spark, docs, corpus_dir))
    assert_same_rows(docs, make_documents(spark, retained_rows))


def test_pipeline_runs_on_empty_tables(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty = pq.read_schema(table_path(corpus_dir, name)).empty_table()
        pq.write_table(empty, table_path(str(tmp_path), name))
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        encoded.columns == ["doc_id", "ids", "n_ids", "round_trip"]
        and encoded.isEmpty()
    )
