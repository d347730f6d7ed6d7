"""Test that verbatim and templated benchmark matches are flagged and clean documents are not.

All questions are synthetic.
"""

import random

from casetrail.llm.decontamination import find_overlaps, flag_contaminated
from tests.llm.support import EDGE_CASE_ROWS, make_documents, prose
from tests.support import assert_same_rows

QUESTION = "{0} walks {2} {3} to the lake, and {1} rows {4} {3} back. How much further does {5} travel?"
ITEM = QUESTION.format("Tom", "Ida", 12, "miles", 7, "Tom")
SHORT_ITEM = "Which planet has the longest rings?"
ITEMS = [
    (1, ITEM),
    *enumerate([ITEM, SHORT_ITEM, SHORT_ITEM, None, "", "Two words"], start=1),
]


def make_benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string").coalesce(2)


def test_template_match_requires_consistent_slot_values(spark, scattered):
    passages = {
        "verbatim": (ITEM, 1),
        "shouted": (ITEM.upper().replace(" ", " !!\n"), 1),
        "refilled": (
            QUESTION.format("Mary Ann", "Zoë", "1,200.5", "m", "two", "Mary Ann"),
            1,
        ),
        "equal numbers": (QUESTION.format("Ben", "Eva", 3, "km", 3, "Ben"), 1),
        "another question": (QUESTION.format("Ben", "Eva", 3, "km", 4, "Eva"), None),
        "one person": (QUESTION.format("Ben", "Ben", 3, "km", 4, "Ben"), None),
        "another type": (
            QUESTION.format("Ben", "Eva", "many", "km", "some", "Ben"),
            None,
        ),
        "short item, tied": (SHORT_ITEM.lower(), 2),
        "fragment": (" ".join(ITEM.split()[:8]), None),
    }
    texts = [
        f"{prose(n)} {text} {prose(-n)}"
        for n, (text, _) in enumerate(passages.values())
    ]
    flags = flag_contaminated(
        make_documents(spark, enumerate(texts)), make_benchmark(spark, ITEMS)
    )
    actual = [(row.item_id, row.contaminated) for row in sorted(flags.collect())]
    expected = {
        case: (item_id, bool(item_id)) for case, (_, item_id) in passages.items()
    }
    assert dict(zip(passages, actual)) == expected


def test_template_match_allows_grammatical_agreement_changes(spark):
    question = (
        "On the {} lap {} lifts {} kg box for {} and then {} rests for {}. Why so long?"
    )
    slot_values = ["3rd", "Tom", "a 5", "2 hours", "he", "4 hours"]
    cases = [
        ({0: "21st"}, True),
        ({1: "McCoy"}, True),
        ({2: "an 8"}, True),
        ({3: "1 hour"}, True),
        ({1: "Ida", 4: "she"}, True),
        ({3: "2 days"}, False),
        ({4: "nobody"}, False),
    ]
    texts = [
        question.format(*(dict(enumerate(slot_values)) | overrides).values())
        for overrides, _ in cases
    ]
    benchmark = make_benchmark(spark, [(1, question.format(*slot_values))])
    flags = flag_contaminated(
        make_documents(spark, enumerate(texts)), benchmark, window=30
    )
    assert [row.contaminated for row in sorted(flags.collect())] == [
        expected for _, expected in cases
    ]


def test_window_overlap_counts_match_brute_force(spark):
    rng = random.Random(0)
    texts, items = (
        [rng.choices("xyz", k=size) for _ in range(20)] for size in (150, 12)
    )

    def get_windows(words: list[str]) -> list[tuple]:
        return list(zip(*(words[n:] for n in range(7))))

    overlap_counts = [
        (
            doc_id,
            item_id,
            sum(window in get_windows(text) for window in get_windows(item)),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    actual = find_overlaps(
        docs, make_benchmark(spark, enumerate(map(" ".join, items))), window=7
    )
    assert_same_rows(
        actual.drop("template_windows"), [row for row in overlap_counts if row[2]]
    )


def test_flags_edge_case_rows_only_if_they_contain_an_item(spark):
    fragments = [(20, ITEM[:40]), (21, ITEM[40:])]
    contaminated_rows = [(22, f"{prose(1, 400_000)} {ITEM}"), (23, ITEM), (23, ITEM)]
    docs = make_documents(spark, [*EDGE_CASE_ROWS, *fragments, *contaminated_rows])
    flags = flag_contaminated(docs, make_benchmark(spark, ITEMS)).select(
        "doc_id", "contaminated"
    )
    assert_same_rows(
        flags,
        [
            (row[0], row in contaminated_rows)
            for row in [*EDGE_CASE_ROWS, *fragments, *contaminated_rows]
        ],
    )


def test_empty_inputs_report_no_contamination(spark):
    flags = flag_contaminated(
        make_documents(spark, [(1, ITEM)]), make_benchmark(spark, [])
    )
    assert_same_rows(flags, [(1, False, 0, 0, None)])
    assert (
        flag_contaminated(
            make_documents(spark, []), make_benchmark(spark, ITEMS)
        ).collect()
        == []
    )
    assert (
        find_overlaps(
            make_documents(spark, [(1, None)]), make_benchmark(spark, [(1, "")])
        ).collect()
        == []
    )
