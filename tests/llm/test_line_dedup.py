"""Test line deduplication against an in-memory reference implementation."""

import random
from collections import defaultdict

import pytest

from casetrail.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.support import EDGE_CASE_ROWS, make_documents
from tests.support import assert_same_rows, collect_sorted_rows


def reference_dedup(
    rows: list[tuple], min_documents: int, keep_first: bool
) -> list[tuple]:
    occurrences_by_line = defaultdict(set)
    for doc_id, text in rows:
        for position, line in enumerate((text or "").split("\n")):
            occurrences_by_line[line.encode().strip().lower()].add(
                (-1 if doc_id is None else doc_id, position)
            )
    dropped = {
        occurrence
        for key, occurrences in occurrences_by_line.items()
        if key and len({doc_id for doc_id, _ in occurrences}) >= min_documents
        for occurrence in sorted(occurrences)[keep_first:]
    }

    def build_expected_row(doc_id: int | None, lines: list[str]) -> tuple:
        doc_key = -1 if doc_id is None else doc_id
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_key, position) not in dropped
        ]
        return doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)

    return [
        build_expected_row(doc_id, (text or "").split("\n")) for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(1, True), (4, False), (4, True)]
)
def test_deduplicates_hot_lines_across_tasks_and_batches(
    spark, scattered, min_documents, keep_first
):
    rng = random.Random(0)
    lines = [f"line {n}" for n in range(90)] + [
        "Hot",
        " hOT\r",
        "",
        " ",
        "É",
        "é",
        "é\xa0",
    ] * 9
    rows = [(n, "\n".join(rng.choices(lines, k=8))) for n in range(20, 80)]
    rows += [
        *EDGE_CASE_ROWS,
        *rows[:3] * 4,
        (90, "alone\n" * 60),
        (91, "hot\nno id at all\nhot"),
    ]
    docs = make_documents(spark, rows)
    deduped_df = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents, keep_first), with_counts=True
    )
    actual = deduped_df.select("doc_id", "text", "n_lines", "n_dropped")
    assert_same_rows(actual, reference_dedup(rows, min_documents, keep_first))


def test_bitmap_stores_only_keep_drop_transitions(spark):
    docs = make_documents(spark, [(1, "a\nb"), (2, "c\n" + "a\n" * 50_000 + "d\nb")])
    bitmaps = build_keep_bitmaps(docs)
    assert collect_sorted_rows(bitmaps.drop("text_hash")) == [
        (2, 50_001, [1, 50_001, 50_002, 50_003])
    ]
    assert_same_rows(
        apply_bitmaps(docs, bitmaps), make_documents(spark, [(1, "a\nb"), (2, "c\nd")])
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert apply_bitmaps(docs, build_keep_bitmaps(docs)).collect() == []
