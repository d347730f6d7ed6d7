"""Helpers for building small test corpora. All words, pages and labels are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_COLUMNS = """fingerprint component_id score ids n_words counts encoded text_hash flips
    position hash start slots item_id label host path rule verdict page row blocks kept""".split()

_SYLLABLES = "ka lo mi ne su ta ri po an el ür ée".split()
_STOP_WORDS = "the of and to in is".split()


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        is_stop_word = rng.random() < 0.3
        return (
            rng.choice(_STOP_WORDS)
            if is_stop_word
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    sentences = (
        " ".join(generate_word() for _ in range(10)) for _ in range(words // 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "Two words",
    "ÄÖÜ İ ß ǅ\x00\x1c\x85\xa0  漢字かな 🙂 é ▁ \U000e0041",
    "x" * 3000,
    prose(999, 100_000),
]
# The edge-case texts, plus a duplicate row and a null id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, EDGE_CASE_TEXTS[4]),
    (None, "No id at all"),
]


def add_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a `doc_id, text` DataFrame with extra columns that the operators must ignore."""
    return add_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)
    )


def make_labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, label int").coalesce(2)
