"""Shared streaming infrastructure: triggers, exactly-once state tables and event-time ordering.

Jobs with per-user state persist it in tables and run in `foreachBatch`. Spark's keyed state would
send all clicks of a hot key, such as a shared account, to one task; batch operators distribute them.
"""

import logging
import time
from abc import ABC, abstractmethod
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct, unix_millis, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from casetrail.functions.clock import HOUR_MS, LATEST_MS, MINUTE_MS, SECOND_MS
from casetrail.operators.clicks import ARRIVAL_ORDER
from casetrail.skew.joins import SkewJoiner
from casetrail.sources.messages import DECODED_SCHEMA, decode_clicks
from casetrail.sources.scratch import ScratchTable, materialize, scratch_scope
from casetrail.sources.state import (
    Batch,
    SavedState,
    Snapshot,
    TableSpec,
    partition_by_key,
)

_log = logging.getLogger(__name__)

TRIGGER_INTERVAL = "5 seconds"

# A click's event time is trusted if it is within this tolerance of its arrival time.
CLOCK_TOLERANCE_MS = HOUR_MS

# Extra watermark delay for partitions that are consumed at different rates. It only makes
# corrections less frequent: clicks that arrive even later are still counted.
_ALLOWED_LATENESS_MS = 10 * MINUTE_MS


def start_query(writer: DataStreamWriter, drain: bool = False) -> StreamingQuery:
    """Start a query with a five-second trigger or, with `drain`, process available data and stop."""
    trigger = {"availableNow": True} if drain else {"processingTime": TRIGGER_INTERVAL}
    return writer.trigger(**trigger).start()


def monitor_query(query: StreamingQuery, report_seconds: int = 60) -> None:
    """Block until the query terminates, periodically logging its input and processing rates."""
    while not query.awaitTermination(report_seconds):
        if progress := query.lastProgress:
            rates = progress.inputRowsPerSecond, progress.processedRowsPerSecond
            _log.info("Messages per second: %.0f arriving, %.0f processed.", *rates)


def has_trusted_time() -> Column:
    return expr(f"""epochtime BETWEEN unix_millis(received_at) - {CLOCK_TOLERANCE_MS}
                          AND unix_millis(received_at) + {CLOCK_TOLERANCE_MS}""")


class MessageJob(ABC):
    """Base job that maintains tables under `root`. Skips committed batches replayed after a restart."""

    tables: ClassVar[dict[str, TableSpec]]

    def __init__(self, spark: SparkSession, root: str):
        self._checkpoint = f"{root}/checkpoint"
        self._state = SavedState(spark, f"{root}/tables", **self.tables)

    def start(self, messages: DataFrame, drain: bool = False) -> StreamingQuery:
        writer = messages.writeStream.option("checkpointLocation", self._checkpoint)
        return start_query(writer.foreachBatch(self.take_batch), drain)

    def drain(self, messages: DataFrame) -> Self:
        """Process all currently available messages, then stop."""
        self.start(messages, drain=True).awaitTermination()
        return self

    def take_batch(self, messages: DataFrame, batch_no: int) -> None:
        snapshot = self._state.latest()
        if batch_no > snapshot.batch_no:
            with scratch_scope():
                self._process(messages, snapshot, batch_no)

    def table(self, name: str) -> DataFrame:
        """Read one of the job's tables as of the last committed batch."""
        return self._state.latest().read(name)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    @abstractmethod
    def _process(self, messages: DataFrame, snapshot: Snapshot, batch_no: int) -> None:
        """Process a new micro-batch and commit it on top of `snapshot`."""


class OrderedClickJob(MessageJob):
    """Base job that processes each user's clicks in event-time order.

    Clicks are buffered until the *watermark* (each batch's `mark`) passes them, at which point no
    earlier trusted click is expected. Only trusted clicks advance the watermark, and a drain advances
    it only after its last message. Clicks that arrive behind it trigger corrections, so results do
    not depend on read order. Clicks with untrusted event times are quarantined in `set_aside`.
    """

    tables: ClassVar[dict[str, TableSpec]] = {
        "waiting": TableSpec(DECODED_SCHEMA),
        "set_aside": TableSpec(f"{DECODED_SCHEMA}, reason string"),
    }

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._is_draining = False

    def start(self, messages: DataFrame, drain: bool = False) -> StreamingQuery:
        if self._state.latest().mark == LATEST_MS:
            raise RuntimeError("The job was closed, so it takes no more messages.")
        self._is_draining = drain
        return super().start(messages, drain)

    def drain(self, messages: DataFrame) -> Self:
        snapshot = super().drain(messages)._state.latest()
        if snapshot.batch_no % 2 == 0:
            max_arrival_ms = (
                snapshot.read("waiting")
                .agg(F.max(unix_millis("received_at")))
                .first()[0]
            )
            self._release(snapshot, _compute_watermark(snapshot, max_arrival_ms))
        return self

    def finish(self, messages: DataFrame) -> Self:
        """Process the remaining messages of a stream that has ended, then close the job."""
        return super().drain(messages).close()

    def close(self) -> Self:
        """Mark the stopped stream as permanently ended and flush all buffered clicks."""
        self._release(self._state.latest(), LATEST_MS)
        return self

    def take_batch(self, messages: DataFrame, batch_no: int) -> None:
        # Odd batch numbers are reserved for the flush that follows a drain.
        super().take_batch(messages, 2 * batch_no)

    def _process(self, messages: DataFrame, snapshot: Snapshot, batch_no: int) -> None:
        is_late = has_trusted_time() & (col("epochtime") < snapshot.mark)
        clicks = ScratchTable(
            decode_clicks(messages),
            newest=F.max(when(has_trusted_time(), unix_millis("received_at"))),
            late=count_if(is_late),
        )
        watermark = (
            snapshot.mark
            if self._is_draining
            else _compute_watermark(snapshot, clicks.measured["newest"])
        )
        with self._state.batch(snapshot, batch_no, watermark) as batch:
            untrusted = clicks.rows.where(~has_trusted_time())
            batch.write(
                "set_aside", untrusted.withColumn("reason", lit("untrusted_time"))
            )
            batch.write(
                "waiting",
                clicks.rows.where(has_trusted_time() & ~is_late),
                still_needed=col("epochtime") >= snapshot.mark,
            )
            late_clicks = (
                clicks.rows.where(is_late) if clicks.measured["late"] else None
            )
            if late_clicks is not None or watermark > snapshot.mark:
                self._advance(
                    _read_ready_clicks(batch.after, batch), late_clicks, batch
                )

    def _release(self, snapshot: Snapshot, watermark: int) -> None:
        if watermark > snapshot.mark:
            with self._state.batch(snapshot, snapshot.batch_no + 1, watermark) as batch:
                self._advance(_read_ready_clicks(snapshot, batch), None, batch)

    @abstractmethod
    def _advance(
        self, ready_clicks: DataFrame, late_clicks: DataFrame | None, batch: Batch
    ) -> None:
        """Process the clicks up to the new watermark, and any late clicks behind the previous one."""


def _compute_watermark(snapshot: Snapshot, max_arrival_ms: int | None) -> int:
    if max_arrival_ms is None:
        return snapshot.mark
    capped_arrival_ms = min(max_arrival_ms, int(time.time() * SECOND_MS))
    return max(
        snapshot.mark, capped_arrival_ms - CLOCK_TOLERANCE_MS - _ALLOWED_LATENESS_MS
    )


def _read_ready_clicks(snapshot: Snapshot, batch: Batch) -> DataFrame:
    is_ready = (col("epochtime") >= batch.before.mark) & (col("epochtime") < batch.mark)
    return snapshot.read("waiting").where(is_ready)


class RetractingJob(OrderedClickJob):
    """An ordered job whose results never span a resolving click.

    A late click triggers a replay from its user's preceding resolution: results since then are
    retracted and recomputed with the late click included. The `history` table is read only on replay.
    """

    tables = OrderedClickJob.tables | {
        "history": TableSpec(DECODED_SCHEMA, part=partition_by_key("userid"))
    }

    def _advance(
        self, ready_clicks: DataFrame, late_clicks: DataFrame | None, batch: Batch
    ) -> None:
        if late_clicks is None:
            self._take_in(ready_clicks, None, batch)
        else:
            replay = _prepare_replay(late_clicks, batch.before)
            ready_clicks = ready_clicks.unionByName(late_clicks)
            self._take_in(ready_clicks.unionByName(replay.clicks), replay, batch)
        if batch.mark < LATEST_MS:
            batch.write("history", ready_clicks)

    @abstractmethod
    def _take_in(
        self, clicks: DataFrame, replay: "Rewound | None", batch: Batch
    ) -> None:
        """Process clicks on top of the saved state, resetting it for the users in `replay`."""


class Rewound(NamedTuple):
    users: DataFrame
    clicks: DataFrame


def _prepare_replay(late_clicks: DataFrame, snapshot: Snapshot) -> Rewound:
    sort_key = struct(*ARRIVAL_ORDER)
    users = materialize(
        late_clicks.groupBy("userid").agg(F.min(sort_key).alias("first_late"))
    )
    history = SkewJoiner(snapshot.read("history", near=users), "userid")
    is_boundary = col("case_status") & (sort_key < col("first_late"))
    cutoffs = (
        history.join(users)
        .groupBy("userid")
        .agg(F.max(when(is_boundary, sort_key)).alias("cut"))
    )
    replay_clicks = history.join(materialize(cutoffs)).where(
        col("cut").isNull() | (sort_key > col("cut"))
    )
    return Rewound(users.select("userid"), materialize(replay_clicks.drop("cut")))
