"""Predefined queries that each apply one operator to a full table with standard settings."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, lpad, sha2

from casetrail.llm.decontamination import flag_contaminated
from casetrail.llm.html_extraction import extract_main_text
from casetrail.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from casetrail.llm.piece_codec import PieceCodec, encode_documents
from casetrail.llm.piece_model import read_piece_model, resolve_tokenizer_path
from casetrail.llm.quality import train_quality_model
from casetrail.llm.simhash import group_near_duplicates
from casetrail.llm.tables import read_texts
from casetrail.llm.token_counts import WordPieceCounter, count_tokens
from casetrail.llm.toxicity import train_toxicity_model
from casetrail.llm.training import is_held_out
from casetrail.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from casetrail.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
MIN_QUALITY, MIN_TOXICITY = 0.7, 0.3
COMMON_LINE_DOCUMENTS = 10
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    rules = pa.table(list(zip(*URL_RULES)), names=["host", "path", "verdict"])
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), spark.createDataFrame(rules)
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_documents(read_texts(spark, data_dir), load_default_codec())


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    return flag_contaminated(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_texts(spark, data_dir)
    model = train_quality_model(docs, training_labels(spark, data_dir, "quality"))
    return _predictions(docs, model.score("text"), MIN_QUALITY)


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return line counts and each result's SHA-256."""
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    bitmaps = build_keep_bitmaps(docs, COMMON_LINE_DOCUMENTS, keep_first=False)
    deduped = apply_bitmaps(docs, bitmaps, with_counts=True)
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    counter = WordPieceCounter.from_piece_model(
        read_piece_model(resolve_tokenizer_path(PIECE_MODEL))
    )
    return count_tokens(read_texts(spark, data_dir), counter)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_texts(spark, data_dir)
    model = train_toxicity_model(docs, training_labels(spark, data_dir, "toxic"))
    return _predictions(docs, model.score("text"), MIN_TOXICITY)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with site boilerplate removed."""
    texts = extract_main_text(read_texts(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_blocks", "n_boilerplate")


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return `doc_id, label` from `label_col` of the labels table, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def load_default_codec(tokenizer_dir: str | None = None) -> PieceCodec:
    return PieceCodec(
        read_piece_model(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    )


def _predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
