"""Test that streaming results are unaffected by micro-batch boundaries and mid-batch failures."""

import itertools
import os
import time
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from casetrail.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from casetrail.jobs.end_to_end import build_daily_flows
from casetrail.jobs.incremental import HourlyPathCounts
from casetrail.operators.frequency import format_paths_as_text
from casetrail.plans.catalog import sql_definitions
from casetrail.plans.inputs import load_page_versions
from casetrail.sources.messages import decode_clicks
from casetrail.sources.store import ClickStore
from casetrail.sources.tables import MESSAGE_SCHEMA
from casetrail.sources.topic import FolderTopic
from casetrail.streaming.counters import InputRate, MissingPages, PageWindows
from casetrail.streaming.histories import LivePaths, LiveVisits, TurnaroundAlerts
from casetrail.streaming.job import OrderedClickJob, has_trusted_time
from casetrail.streaming.leaders import LiveRanking
from casetrail.streaming.persistence import DistinctClicks, persist_messages
from tests.awkward_tables import (
    MIDNIGHT_MS,
    generate_edge_case_tables,
    millis_to_datetime,
    write_rows,
)
from tests.support import (
    assert_matches_sql,
    interrupted,
    make_message_json,
    collect_sorted_rows,
)

DEFINITIONS = sql_definitions()
TABLE_JOBS = {
    "stream_input_rate": InputRate,
    "stream_page_windows": PageWindows,
    "stream_missing_pages": MissingPages,
    "stream_top_paths": LiveRanking,
    "stream_paths": LivePaths,
    "stream_visits": LiveVisits,
    "stream_turnaround_alerts": TurnaroundAlerts,
    "stream_dedup_clicks": DistinctClicks,
    "late_click_rerank": HourlyPathCounts,
}
TRUSTED_TIME_JOBS = [
    "stream_paths",
    "stream_visits",
    "stream_turnaround_alerts",
    "stream_dedup_clicks",
]


class TopicProducer:
    """Writes messages to a folder topic, one file per micro-batch."""

    def __init__(self, topic_dir: Path):
        topic_dir.mkdir()
        self.topic = FolderTopic(str(topic_dir), {"maxFilesPerTrigger": "1"})
        self._file_numbers = itertools.count()
        self._offsets = itertools.count()
        self._started = time.time()

    def send(self, messages: list[tuple]) -> None:
        file_number = next(self._file_numbers)
        file = Path(self.topic.path, f"{file_number}.parquet")
        write_rows(file, MESSAGE_SCHEMA, messages)
        os.utime(file, (self._started + file_number,) * 2)

    def send_clicks(self, received_minute: int, *clicks: tuple) -> None:
        """Send one batch of clicks given as `(minute, userid, page, flag)` tuples."""
        received_at = millis_to_datetime(MIDNIGHT_MS + received_minute * MINUTE_MS)
        payloads = [
            make_message_json(MIDNIGHT_MS + minute * MINUTE_MS, userid, 0, page, flag)
            for minute, userid, page, flag in clicks
        ]
        self.send(
            [(next(self._offsets), None, payload, received_at) for payload in payloads]
        )


@pytest.fixture
def sender(spark, tmp_path) -> TopicProducer:
    return TopicProducer(tmp_path / "topic")


@pytest.fixture(scope="module")
def thirds(request) -> list[list[tuple]]:
    """Split the edge-case messages into three batches in arrival order."""
    messages = generate_edge_case_tables(request.config.getoption("--awkward-seed"))[
        "click_messages"
    ]
    batch_size = len(messages) // 3
    return [
        messages[:batch_size],
        messages[batch_size : 2 * batch_size],
        messages[2 * batch_size :],
    ]


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_failures_and_replays_do_not_change_results(
    spark, sender, thirds, awkward_dir, tmp_path, name
):
    def run_job():
        job_args = (
            [load_page_versions(spark, awkward_dir)]
            if TABLE_JOBS[name] is MissingPages
            else []
        )
        return TABLE_JOBS[name](spark, str(tmp_path), *job_args).drain(
            sender.topic.stream(spark)
        )

    sender.send(thirds[0])
    with interrupted(StreamingQueryException):
        run_job()
    sender.send(thirds[1])
    run_job()
    delete_last_commit(tmp_path / "checkpoint")
    sender.send(thirds[2])
    assert_matches_sql(final_result(run_job()), awkward_dir, DEFINITIONS[name])


def final_result(job):
    result_df = (job.close() if isinstance(job, OrderedClickJob) else job).result()
    return (
        format_paths_as_text(result_df)
        if isinstance(job, HourlyPathCounts)
        else result_df
    )


@pytest.mark.parametrize("name", TRUSTED_TIME_JOBS)
@pytest.mark.parametrize("is_live", [False, True])
def test_sequential_partition_reads_do_not_drop_clicks(
    spark, sender, thirds, awkward_dir, tmp_path, name, is_live
):
    """Partitions each span the full time range, so a live job sees nearly all clicks as late."""
    messages = [message for batch in thirds for message in batch]
    for partition in range(4):
        sender.send(
            [m for m in messages if zlib.crc32(str(m[2]).encode()) % 4 == partition]
        )
    job = TABLE_JOBS[name](spark, str(tmp_path))
    if is_live:
        for partition in range(4):
            job.take_batch(
                FolderTopic(f"{sender.topic.path}/{partition}.parquet").read(spark),
                partition,
            )
    else:
        job.drain(sender.topic.stream(spark))
    assert_matches_sql(final_result(job), awkward_dir, DEFINITIONS[name])
    untrusted_df = decode_clicks(sender.topic.read(spark)).where(~has_trusted_time())
    assert (
        collect_sorted_rows(job.table("set_aside").drop("reason"))
        == collect_sorted_rows(untrusted_df)
        != []
    )
    if name == "stream_paths":
        assert job.table("paths").where("sign < 0").isEmpty() != is_live


def test_future_dated_message_does_not_advance_watermark(spark, sender, tmp_path):
    job = LivePaths(spark, str(tmp_path))
    sender.send_clicks(10, (10, 1, 9, True))
    sender.send_clicks(2 * DAY_MS // MINUTE_MS, (11, 2, 7, False))
    assert job.drain(sender.topic.stream(spark)).result().isEmpty()
    sender.send_clicks(12, (5, 1, 4, False))
    job.finish(sender.topic.stream(spark))
    assert collect_sorted_rows(job.table("paths").select("path", "sign")) == [
        ([4, 9], 1)
    ]


def test_deduplicates_burst_of_identical_clicks(spark, sender, tmp_path):
    sender.send_clicks(0, *[(0, 1, 4, True)] * 5000, *[(-200, 1, 4, True)] * 3)
    job = DistinctClicks(spark, str(tmp_path)).drain(sender.topic.stream(spark))
    assert (job.result().count(), job.table("set_aside").count()) == (1, 3)


@pytest.mark.parametrize(
    ("job_type", "tables"),
    [
        (LiveRanking, ["clicks", "minutes"]),
        (LivePaths, ["tails", "history"]),
        (TurnaroundAlerts, ["recent_steps", "page_hours", "history"]),
        (DistinctClicks, ["passed_on"]),
        (HourlyPathCounts, ["clicks"]),
    ],
)
def test_small_batch_skips_unaffected_state_files(
    spark, sender, tmp_path, job_type, tables
):
    """User n clicks in hour n. State files without user 9 are corrupted so reading them fails."""
    initial_clicks = [*((n, n, False) for n in range(10)), (12, 9, False)]
    new_clicks = [(13, 9, True), (16, 9, True)]
    for clicks in (initial_clicks, new_clicks):
        rows = [
            (MIDNIGHT_MS + hour * HOUR_MS, user, 0, user, flag)
            for hour, user, flag in clicks
        ]
        sender.send(
            [
                (
                    click[0],
                    None,
                    make_message_json(*click),
                    millis_to_datetime(click[0]),
                )
                for click in rows
            ]
        )
    first_df, second_df = (
        FolderTopic(f"{sender.topic.path}/{n}.parquet").read(spark) for n in (0, 1)
    )
    job = job_type(spark, str(tmp_path))
    job.take_batch(first_df, 0)

    original_contents = {}
    for file in (
        f for table in tables for f in tmp_path.glob(f"tables/*/{table}/*/*.parquet")
    ):
        state_columns = pq.ParquetFile(file).read().to_pydict()
        if 9 not in state_columns.get("userid", state_columns.get("pageid")):
            original_contents[file] = file.read_bytes()
            file.write_text("not Parquet")
    assert len(original_contents) >= 4 * len(tables)
    job.take_batch(second_df, 1)
    for file, content in original_contents.items():
        file.write_bytes(content)

    single_batch_job = job_type(spark, str(tmp_path / "at_once"))
    single_batch_job.take_batch(first_df.union(second_df), 0)
    assert collect_sorted_rows(final_result(job)) == collect_sorted_rows(
        final_result(single_batch_job)
    )


def test_skewed_hour_partition_is_written_by_multiple_tasks(
    spark, sender, configure, tmp_path
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    for file_number in range(4):
        sender.send_clicks(
            0, *((0, 2000 * file_number + user, 4, True) for user in range(2000))
        )
    store = ClickStore(spark, str(tmp_path / "store"))
    topic = FolderTopic(sender.topic.path)
    persist_messages(
        topic, store, str(tmp_path / "checkpoint"), drain=True
    ).awaitTermination()
    assert store.read().count() == 8000 and len(store.read().inputFiles()) > 1


def test_stream_persists_incoming_messages_until_stopped(spark, sender, tmp_path):
    store = ClickStore(spark, str(tmp_path / "store"))
    query = persist_messages(sender.topic, store, str(tmp_path / "checkpoint"))
    try:
        sender.send_clicks(0, (0, 1, 4, True))
        query.processAllAvailable()
        assert query.isActive and store.read("year=2018/month=02").count() == 1
    finally:
        query.stop()
    with pytest.raises(ValueError, match="A stream owns"):
        store.append(store.read())


def test_end_to_end_pipeline_catches_up_on_rerun(
    spark, sender, thirds, awkward_dir, tmp_path
):
    sender.send(thirds[0] + thirds[1])
    build_daily_flows(spark, sender.topic, str(tmp_path))
    sender.send(thirds[2])
    for _ in range(2):
        flows_df = build_daily_flows(spark, sender.topic, str(tmp_path))
    assert_matches_sql(flows_df, awkward_dir, DEFINITIONS["stream_to_sankey"])


def test_path_is_emitted_after_watermark_passes(spark, sender, tmp_path):
    job = LivePaths(spark, str(tmp_path))
    sender.send_clicks(10, (0, 1, 4, False), (10, 1, 9, True), (-200, 1, 7, False))
    assert job.drain(sender.topic.stream(spark)).result().count() == 0

    sender.send_clicks(60, (5, 1, 5, False))
    sender.send_clicks(200, (200, 2, 1, False))
    assert collect_sorted_rows(
        job.drain(sender.topic.stream(spark)).result().select("path")
    ) == [([4, 5, 9],)]

    sender.send_clicks(20, (6, 1, 8, False))
    changelog_df = (
        job.drain(sender.topic.stream(spark)).table("paths").select("path", "sign")
    )
    assert collect_sorted_rows(changelog_df) == [
        ([4, 5, 8, 9], 1),
        ([4, 5, 9], -1),
        ([4, 5, 9], 1),
    ]
    assert collect_sorted_rows(job.table("set_aside").select("pageid_target")) == [(7,)]


def test_late_click_updates_counts_for_affected_hour_only(spark, sender, tmp_path):
    sender.send_clicks(3, (0, 1, 4, False), (2, 1, 9, True))
    sender.send_clicks(60, (60, 1, 7, True), (1, 1, 5, False))
    for _ in range(2):
        job = HourlyPathCounts(spark, str(tmp_path)).drain(sender.topic.stream(spark))
    assert collect_sorted_rows(job.counts()) == [
        (MIDNIGHT_MS, [4, 5, 9], 1),
        (MIDNIGHT_MS + HOUR_MS, [7], 1),
    ]
    assert collect_sorted_rows(job.result()) == [
        (MIDNIGHT_MS, [4, 5, 9], 0, 1),
        (MIDNIGHT_MS, [4, 9], 1, 0),
    ]


def test_late_click_retracts_affected_path(spark, sender, tmp_path):
    job = LiveRanking(spark, str(tmp_path))
    sender.send_clicks(
        9, (0, 1, 3, True), (2, 1, 4, False), (4, 1, 5, False), (8, 1, 9, True)
    )
    job.drain(sender.topic.stream(spark))
    assert collect_sorted_rows(job.result()) == [(1, [3], 1), (2, [4, 5, 9], 1)]

    sender.send_clicks(9000, (3, 1, 3, True))
    job.drain(sender.topic.stream(spark))
    assert collect_sorted_rows(job.result()) == [
        (1, [3], 1),
        (2, [4, 3], 1),
        (3, [5, 9], 1),
    ]


def test_unchanged_path_ranks_first_when_top_path_count_drops(spark, sender, tmp_path):
    job = LiveRanking(spark, str(tmp_path), limit=1)
    sender.send_clicks(
        5, (1, 1, 3, True), (1, 2, 3, True), (1, 3, 4, True), (1, 4, 4, True)
    )
    sender.send_clicks(6, (0, 1, 9, False))
    assert collect_sorted_rows(job.drain(sender.topic.stream(spark)).result()) == [
        (1, [4], 2)
    ]


def test_alert_is_emitted_once_despite_later_turnarounds(spark, sender, tmp_path):
    users = range(4)
    sender.send_clicks(
        1, *((step, user, 4 + step, False) for user in users for step in (0, 1))
    )
    sender.send_clicks(100, *((100, user, 4, False) for user in users[:3]))
    sender.send_clicks(200, (200, users[3], 4, False))
    job = (
        TurnaroundAlerts(spark, str(tmp_path)).drain(sender.topic.stream(spark)).close()
    )
    assert collect_sorted_rows(job.table("alerts")) == [(MIDNIGHT_MS, 5, 4, 3)]
    assert collect_sorted_rows(job.result()) == [(MIDNIGHT_MS, 5, 4, 4, True)]
    with pytest.raises(RuntimeError, match="closed"):
        job.start(sender.topic.stream(spark))


def test_window_width_must_be_multiple_of_slide(spark, tmp_path):
    with pytest.raises(ValueError, match="whole number"):
        PageWindows(spark, str(tmp_path), width_ms=HOUR_MS, slide_ms=7 * MINUTE_MS)
