"""Corpus pipeline: quality filtering, line and near-duplicate removal, decontamination, encoding.

Each stage takes `(spark, docs, sf_dir)`, and all but the last preserve the columns of `docs`,
including extra ones. Null text is treated as empty, and empty input yields empty output. Documents
are keyed by both id and text, so rows with duplicate or null ids are evaluated independently.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length, struct, xxhash64

from casetrail.llm import queries
from casetrail.llm.decontamination import find_overlaps
from casetrail.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from casetrail.llm.piece_codec import encode_documents
from casetrail.llm.quality import train_quality_model
from casetrail.llm.simhash import group_near_duplicates
from casetrail.llm.tables import read_texts
from casetrail.skew.sampling import fits_broadcast
from casetrail.sources.scratch import ScratchTable, materialize
from casetrail.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score below the quality threshold."""
    model = train_quality_model(docs, queries.training_labels(spark, sf_dir, "quality"))
    return docs.where(model.score("text") >= queries.MIN_QUALITY)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of lines shared by many documents, and update `n_chars`.

    This preserves one copy of a heavily duplicated document instead of emptying all of them.
    """
    deduped_df = apply_bitmaps(
        docs, build_keep_bitmaps(docs, queries.COMMON_LINE_DOCUMENTS, keep_first=True)
    )
    return deduped_df.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single copy of the document with the smallest id in each near-duplicate group."""
    groups = group_near_duplicates(_with_document_key(docs))
    copy_counts = groups.groupBy("doc_id", "component_id").count()
    duplicate_keys = materialize(
        copy_counts.where("doc_id <> component_id OR count > 1")
    )
    unique_df = _join_ids(docs, duplicate_keys, "anti")
    repeated_canonical_keys = duplicate_keys.where("doc_id = component_id")
    if repeated_canonical_keys.isEmpty():
        return unique_df
    return unique_df.union(
        _join_ids(docs, repeated_canonical_keys, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    overlaps = find_overlaps(
        _with_document_key(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _join_ids(docs, overlaps, "anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, and check that they decode back to its text."""
    return encode_documents(docs, queries.load_default_codec())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and encode the documents in `sf_dir`, materializing the output of each stage."""
    docs = read_texts(spark, sf_dir)
    previous_table = None
    for _, stage in STAGES:
        stage_table = ScratchTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.discard()
        docs = stage_table.rows
        previous_table = stage_table
    return docs


def _document_key(docs: DataFrame) -> Column:
    return struct(docs["doc_id"], xxhash64(docs["text"]).alias("text_hash"))


def _with_document_key(docs: DataFrame) -> DataFrame:
    return docs.select(_document_key(docs).alias("doc_id"), "text")


def _join_ids(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Hash join on the document key, building on the much smaller ids to avoid sorting texts."""
    ids = keys_df.select("doc_id")
    ids = ids.hint("broadcast" if fits_broadcast(ids) else "shuffle_hash")
    return docs.join(ids, _document_key(docs) == ids["doc_id"], how)
