"""Deduplicate lines across documents without shuffling the line text.

Line hashes are range-partitioned and sorted by hash, document and position. A streaming scan then
determines whether each line is the first occurrence and how many documents contain it. The result
for each document is a run-length encoded bitmap of the lines to keep.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from casetrail.llm.batches import flat_map_texts, parent_indices, sanitize_text
from casetrail.llm.sorted_scan import scan_sorted
from casetrail.llm.words import to_numpy_mask
from casetrail.skew.sampling import fits_broadcast
from casetrail.sources.scratch import materialize, scratch_scope

_LINE = ["line_high", "line_low"]
_DOCUMENT = ["doc_id", "text_hash"]


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = 1, keep_first: bool = True
) -> DataFrame:
    """Return `doc_id, text_hash, n_dropped, flips` for each document with lines to drop.

    Texts are split on line feeds. The deduplication key is the line with ASCII whitespace trimmed
    and A-Z lowercased. If a key appears in at least `min_documents` documents, all occurrences are
    dropped, except the first by `doc_id` and position if `keep_first`. Blank lines are always kept.

    `flips` lists the zero-based positions where the bitmap toggles, starting from "keep". Rows with
    the same id and text count as one document; null ids sort first.
    """
    texts = docs.select("doc_id", _text_hash(col("text")).alias("text_hash"), "text")
    with scratch_scope() as keep:
        lines = flat_map_texts(
            texts, _hash_lines, "position int, line_high bigint, line_low bigint"
        )
        scanner = partial(_find_lines_to_drop, min_documents, keep_first)
        dropped = scan_sorted(
            materialize(lines), _LINE, [*_DOCUMENT, "position"], scanner
        )
        dropped_by_doc = dropped.groupBy(_DOCUMENT).agg(
            collect_set("position").alias("dropped")
        )
        shifted = transform("dropped", lambda position: position + 1)
        flips = concat(
            array_except("dropped", shifted), array_except(shifted, "dropped")
        )
        n_dropped = size("dropped").cast("bigint").alias("n_dropped")
        return keep(
            dropped_by_doc.select(
                *_DOCUMENT, n_dropped, sort_array(flips).alias("flips")
            )
        )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, with_counts: bool = False
) -> DataFrame:
    """Return all rows and columns of `docs`, with `text` reduced to the kept lines joined by `\\n`.

    A null text is treated as one empty line and returned as an empty string. `with_counts` adds
    `n_lines` (the original line count) and `n_dropped`, replacing any columns with those names.
    """
    # Bitmaps are much smaller than the texts, so use a hash join to avoid sorting the texts.
    bitmaps = bitmaps.hint("broadcast" if fits_broadcast(bitmaps) else "shuffle_hash")
    same_id = docs["doc_id"].eqNullSafe(bitmaps["doc_id"])
    joined = docs.join(
        bitmaps, same_id & (_text_hash(docs["text"]) == bitmaps["text_hash"]), "left"
    )

    text = sanitize_text(docs["text"])
    flips = bitmaps["flips"]
    lines = split(text, "\n")
    kept_lines = transform(
        array(lines), lambda line_array: _kept_lines(line_array, flips)
    )[0]
    columns = {name: docs[f"`{name}`"] for name in docs.columns}
    columns["text"] = when(flips.isNull(), text).otherwise(array_join(kept_lines, "\n"))
    if with_counts:
        columns["n_lines"] = size(lines).cast("bigint")
        columns["n_dropped"] = coalesce(bitmaps["n_dropped"], lit(0))
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def _text_hash(text: Column) -> Column:
    """Return the join key that matches a bitmap to the exact text it was built from."""
    return xxhash64(text)


def _kept_lines(lines: Column, flips: Column) -> Column:
    def slice_run(run: Column) -> Column:
        start = coalesce(get(flips, 2 * run - 1), lit(0))
        return F.slice(
            lines, start + 1, coalesce(get(flips, 2 * run), size(lines)) - start
        )

    return flatten(transform(sequence(lit(0), shiftright(size(flips), 1)), slice_run))


def _hash_lines(texts: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Hash each non-blank line to 128 bits, enough to avoid collisions among trillions of lines."""
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    keys = pc.ascii_trim_whitespace(lines.flatten()).cast(pa.large_binary())
    non_blank = np.flatnonzero(pc.binary_length(keys).to_numpy())
    digests = b"".join(map(xxhash.xxh3_128_digest, keys.take(non_blank).to_pylist()))
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    offsets = lines.offsets.to_numpy()
    text_indices = parent_indices(offsets)[non_blank]
    positions = (non_blank - offsets[text_indices]).astype(np.int32)
    return text_indices, {"position": positions, "line_high": high, "line_low": low}


def _find_lines_to_drop(
    min_documents: int, keep_first: bool, lines: pa.RecordBatch, is_whole: bool
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the lines to drop and the lines to defer from a sorted batch.

    Unless `is_whole`, the first and last keys may continue in adjacent batches, so their lines
    from the first `min_documents` documents are deferred.
    """
    lines = lines.filter(_differs_from_previous(lines, lines.column_names))
    is_first = _differs_from_previous(lines, _LINE)
    key_ids = np.cumsum(is_first) - 1
    key_starts = np.flatnonzero(is_first)
    documents_seen = np.cumsum(is_first | _differs_from_previous(lines, _DOCUMENT))
    rank = documents_seen - documents_seen[key_starts][key_ids] + 1
    is_common = np.maximum.reduceat(rank, key_starts)[key_ids] >= min_documents
    is_boundary_key = (key_ids == 0) | (key_ids == key_ids[-1])
    deferred = is_boundary_key & (rank <= min_documents) & (not is_whole)
    return lines.filter(is_common & ~deferred & ~(is_first & keep_first)), lines.filter(
        deferred
    )


def _differs_from_previous(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """Flag rows that differ from the previous row in `columns`, using null-safe comparison."""
    changed = np.zeros(len(batch) - 1, bool)
    for name in columns:
        current = batch[name][1:]
        previous = batch[name][:-1]
        null_mismatch = pc.xor(current.is_null(), previous.is_null())
        changed |= to_numpy_mask(
            pc.coalesce(pc.not_equal(current, previous), null_mismatch)
        )
    return np.append(True, changed)
