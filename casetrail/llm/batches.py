"""Run NumPy code inside Spark tasks on slices of Arrow batches with a bounded byte size."""

import sys
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_SLICE_BYTES = 2 << 20
_SUM_BLOCK_CELLS = 2048


def limit_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size for long texts, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def strings_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their start offsets, plus the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. The inverse of `strings_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def is_character_start(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index for each element of a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def iter_slices(offsets: np.ndarray, max_size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of lists with up to `max_size` total elements. Longer lists get a slice each."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply `func` as an Arrow UDF that returns one value of `return_type` per text."""
    limit_batches(SparkSession.active())

    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in iter_slices(strings_to_bytes(texts)[1])
            ]
        )

    return arrow_udf(map_slices, return_type)(sanitize_text(text))


def flat_map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], tuple[np.ndarray, Mapping[str, np.ndarray | pa.Array]]],
    schema: str,
) -> DataFrame:
    """Expand the `text` column into zero or more rows of `schema`, keeping the other columns.

    `func` returns the source text index of each output row, along with the new columns.
    """
    limit_batches(df.sparkSession)

    def flat_map_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _text_slices(batches):
            source_indices, columns = func(batch["text"])
            passthrough = batch.drop_columns("text").take(source_indices)
            yield pa.record_batch(
                {**dict(zip(passthrough.column_names, passthrough.columns)), **columns}
            )

    output_schema = f"{df.drop('text').schema.toDDL()}, {schema}"
    return df.withColumn("text", sanitize_text("text")).mapInArrow(
        flat_map_slices, output_schema
    )


def aggregate_counts(
    df: DataFrame,
    update_counts: Callable[[np.ndarray, pa.RecordBatch], None],
    num_cells: int,
) -> np.ndarray:
    """Aggregate `num_cells` counters, which `update_counts` increments per batch of `text` rows.

    Each task builds its own partial counts. These are summed by block across many tasks, so the
    driver receives each counter once, regardless of the number of tasks.
    """
    limit_batches(df.sparkSession)
    shape = (-(-num_cells // _SUM_BLOCK_CELLS), _SUM_BLOCK_CELLS)

    def to_blocks(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        nonzero = np.flatnonzero(counts.any(axis=1))
        if nonzero.size:
            yield pa.record_batch(
                {"block": nonzero, "sums": [counts[i].tobytes() for i in nonzero]}
            )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for block, sums in zip(batch["block"].to_pylist(), batch["sums"]):
                counts[block] += np.frombuffer(sums.as_buffer(), np.int64)
        return counts

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in _text_slices(batches):
            update_counts(counts.reshape(-1), batch)
        return to_blocks(counts)

    schema = "block bigint, sums binary"
    partial_counts = df.withColumn("text", sanitize_text("text")).mapInArrow(
        count_partition, schema
    )
    totals = partial_counts.repartition("block").mapInArrow(
        lambda batches: to_blocks(sum_blocks(batches)), schema
    )
    return sum_blocks(totals.toArrow().to_batches()).reshape(-1)[:num_cells]


def _text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(strings_to_bytes(batch["text"])[1]):
            yield batch[row_slice]
