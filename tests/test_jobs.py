"""Test the batch jobs' output, idempotency and recovery from interruptions.

The unparseable fields and malformed lines in these tests are synthetic.
"""

import json
import logging
import re
from pathlib import Path
from unittest.mock import patch

import pytest

from casetrail.functions.clock import DAY_MS, HOUR_MS, LATEST_MS
from casetrail.jobs import upkeep
from casetrail.jobs.archive import ArchiveLoad, count_distinct_paths
from casetrail.jobs.export import CsvExport, publish
from casetrail.jobs.incremental import CurrentSitemap, RunningPathCounts
from casetrail.jobs.ranking import backfill, rank_slice
from casetrail.sources.ledger import VersionedOutput
from casetrail.sources.runs import RunStore
from casetrail.sources.store import FORMAT_OPTIONS, ClickStore
from casetrail.sources.tables import CLICK_FIELDS, TABLE_SCHEMAS
from casetrail.sources.topic import FolderTopic
from tests.awkward_tables import MIDNIGHT_MS
from tests.support import (
    assert_same_rows,
    click_log,
    make_clicks_from_histories,
    interrupted,
    make_message_json,
    collect_sorted_rows,
    make_stored_clicks,
)

DAY = "year=2018/month=02/day=13"
NEXT_DAY = "year=2018/month=02/day=14"
TWO_DAY_CLICKS = [
    (MIDNIGHT_MS, 1, 0, 4, "False"),
    (MIDNIGHT_MS + HOUR_MS, "001", 4, 9, " yes"),
    (MIDNIGHT_MS + HOUR_MS, 2, 0, 4, "maybe"),
    (MIDNIGHT_MS + HOUR_MS, "12x", 0, 4, "True"),
    (MIDNIGHT_MS + DAY_MS, 2, 4, 5, "False"),
]


@pytest.fixture
def store(spark, tmp_path) -> ClickStore:
    return ClickStore(spark, str(tmp_path / "store")).append(
        make_stored_clicks(spark, TWO_DAY_CLICKS)
    )


def test_ranking_writes_json_lines_and_rejected_rows(spark, store, tmp_path):
    ranking = rank_slice(store, DAY, str(tmp_path))
    assert collect_sorted_rows(ranking) == [(1, [], 1), (2, [4], 1), (3, [4, 9], 1)]
    (file,) = (tmp_path / "results" / DAY).glob("*.json")
    records = [json.loads(line) for line in file.read_text().splitlines()]
    assert records == [{"value": path, "count": 1} for path in ([], [4], [4, 9])]
    rejects = spark.read.parquet(
        VersionedOutput(spark, f"{tmp_path}/rejects/{DAY}").current()
    )
    assert collect_sorted_rows(rejects.select("userid", "reject_reason")) == [
        ("12x", "no_user")
    ]


def test_overwriting_existing_run_requires_replace_flag(store, tmp_path):
    rank_slice(store, "year=2018", str(tmp_path))
    with pytest.raises(FileExistsError):
        rank_slice(store, "year=2018", str(tmp_path))
    ranking = rank_slice(
        store, "year=2018", str(tmp_path), replace=True, resolved_only=True
    )
    assert collect_sorted_rows(ranking) == [(1, [4, 9], 1)]


def test_backfill_recomputes_only_incomplete_and_stale_runs(spark, store, tmp_path):
    def count_files_per_run() -> list[int]:
        return [
            len(list((tmp_path / "results" / day).glob("*.json")))
            for day in (DAY, NEXT_DAY)
        ]

    def save_first_day_only(runs, *args, save_all=RunStore.save_all):
        if runs.holds(DAY):
            raise InterruptedError
        save_all(runs, *args)

    with patch.object(RunStore, "save_all", save_first_day_only), pytest.raises(
        InterruptedError
    ):
        backfill(store, str(tmp_path), runs_per_pass=1)
    staging_dir = tmp_path / "results" / NEXT_DAY / "_temporary"
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-0.json").write_text('{"value":[7],"count":1}\n{"val')
    runs = backfill(store, str(tmp_path))
    assert count_files_per_run() == [1, 1] and collect_sorted_rows(
        runs.read(NEXT_DAY)
    ) == [(1, [5], 1)]

    store.append(
        make_stored_clicks(spark, [(MIDNIGHT_MS + DAY_MS + 1, 2, 5, 6, "False")])
    )
    backfill(store, str(tmp_path))
    assert count_files_per_run() == [1, 2] and collect_sorted_rows(
        runs.read(NEXT_DAY)
    ) == [(1, [5, 6], 1)]


def test_validation_splits_rows_into_valid_and_quarantined(store, tmp_path):
    valid_df, quarantined_df = upkeep.validate(store.read(), str(tmp_path))
    assert sorted(row.userid for row in valid_df.collect()) == [1, 1, 2, 2]
    assert collect_sorted_rows(quarantined_df.select("userid", "reject_reason")) == [
        ("12x", "no_user")
    ]


def test_compaction_recovers_from_interruption_and_is_idempotent(
    spark, store, tmp_path
):
    def collect_with_counts(compacted: ClickStore) -> list[tuple]:
        return collect_sorted_rows(compacted.read(extra_columns=upkeep.COPIES_COLUMN))

    store.append(make_stored_clicks(spark, TWO_DAY_CLICKS).replace("01", "20", "hour"))
    target = str(tmp_path / "compacted")
    with interrupted():
        upkeep.compact(store, target)
    assert store.read().count() == 10

    first_run_rows = collect_with_counts(upkeep.compact(store, target))
    assert first_run_rows == [
        (*row[:5], 2, *row[5:])
        for row in collect_sorted_rows(make_stored_clicks(spark, TWO_DAY_CLICKS))
    ]
    recompacted = upkeep.compact(ClickStore(spark, target), target)
    assert (
        collect_with_counts(recompacted) == first_run_rows
        and len(recompacted.read().inputFiles()) == 3
    )


def list_data_files(directory: Path) -> set[Path]:
    return {file.relative_to(directory) for file in directory.rglob("part-*")}


@pytest.mark.parametrize("target", ["compacted", "store"])
def test_compaction_rewrites_only_partitions_with_new_clicks(
    spark, store, tmp_path, target
):
    target = tmp_path / target
    upkeep.compact(store, str(target))
    files_before = list_data_files(target)
    upkeep.compact(store, str(target))
    assert list_data_files(target) == files_before

    store.append(
        make_stored_clicks(spark, TWO_DAY_CLICKS[1:2]).replace("01", "20", "hour")
    )
    files_before = list_data_files(target)
    compacted = upkeep.compact(store, str(target))
    assert [str(file.parent) for file in list_data_files(target) - files_before] == [
        f"{DAY}/hour=01"
    ]
    for uri in compacted.rewrites.superseded():
        Path(uri).unlink()
    parquet_rows = spark.read.parquet(str(target)).collect()
    assert sorted(row.copies for row in parquet_rows) == [1, 1, 1, 1, 2]


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_erasure_recovers_from_interruption_and_rewrites_only_affected_partitions(
    spark, tmp_path, file_format
):
    store = ClickStore(spark, str(tmp_path), file_format).append(
        make_stored_clicks(spark, TWO_DAY_CLICKS)
    )
    requests = spark.sql("SELECT 2L AS userid")
    files_before = list_data_files(tmp_path)

    def run_erasure() -> set[str]:
        return upkeep.erase_customers(store, requests, lambda uri: Path(uri).unlink())

    with interrupted():
        run_erasure()
    assert_same_rows(store.read(), make_stored_clicks(spark, TWO_DAY_CLICKS))
    run_erasure()
    assert_same_rows(
        store.read(),
        make_stored_clicks(spark, [row for row in TWO_DAY_CLICKS if row[1] != 2]),
    )
    files_after = list_data_files(tmp_path)
    assert [str(file.parent) for file in files_after & files_before] == [
        f"{DAY}/hour=00"
    ] and len(files_after) == 2
    assert run_erasure() == set() and list_data_files(tmp_path) == files_after


def test_erasure_preserves_compaction_duplicate_counts(spark, store, tmp_path):
    store.append(make_stored_clicks(spark, TWO_DAY_CLICKS))
    compacted = upkeep.compact(store, str(tmp_path / "compacted"))
    for target_store in (compacted, store):
        upkeep.erase_customers(
            target_store, spark.sql("SELECT 2L AS userid"), lambda uri: None
        )
        df = upkeep.compact(store, compacted.root).read(
            extra_columns=upkeep.COPIES_COLUMN
        )
        assert collect_sorted_rows(df.select("userid", "copies")) == [
            ("001", 2),
            ("1", 2),
            ("12x", 2),
        ]


def write_archive_file(directory, start_time: str, lines: list[str]) -> str:
    directory.mkdir(exist_ok=True)
    (directory / f"clickstreams-{start_time}.json").write_text(
        "".join(f"{line}\n" for line in lines)
    )
    return str(directory)


def test_distinct_path_count_parses_strictly_and_writes_csv(spark, tmp_path, caplog):
    clicks = [
        (10, 7, 0, 2, True),
        (9, 7, 0, 1, "true"),
        (1, "007", 0, 1, False),
        ("x", 7, 0, 3, 0),
    ]
    lines = [*(make_message_json(*click) for click in clicks), "{cut off"]
    archive = write_archive_file(tmp_path / "archive", "20180130T060000", lines)
    with caplog.at_level(logging.INFO, "casetrail"):
        summary = count_distinct_paths(spark, "20180130", archive, str(tmp_path))
    assert collect_sorted_rows(summary) == [(3, 3, 2)]
    assert "Paths of user '007': [[1]]" in caplog.text

    (result_dir,) = tmp_path.glob("results-*")
    assert re.fullmatch(r"results-20180130-\d{8}T\d{6}", result_dir.name)
    assert [file.read_text() for file in result_dir.glob("*.csv")] == ["3\n"]
    assert_same_rows(
        spark.read.text(str(next(tmp_path.glob("rejects-*")))), zip(lines[3:])
    )


def test_logged_paths_are_not_truncated(spark, tmp_path, caplog):
    lines = [make_message_json(page, 7, 0, page, page == 149) for page in range(180)]
    archive = write_archive_file(tmp_path / "archive", "20180130T060000", lines)
    with caplog.at_level(logging.INFO, "casetrail"):
        count_distinct_paths(spark, "20180130", archive, str(tmp_path))
    assert (
        f"Paths of user '7': {[list(range(150)), list(range(150, 180))]}" in caplog.text
    )


def test_each_archive_file_is_loaded_once(spark, tmp_path):
    valid_line = make_message_json(MIDNIGHT_MS, 1, 0, 4, True)
    invalid_time_line = make_message_json(-1, 1, 0, 4, True)
    archive = write_archive_file(
        tmp_path / "archive", "1 a+b", [valid_line, valid_line, "", invalid_time_line]
    )
    ArchiveLoad(spark, str(tmp_path)).run(archive).run(archive)
    write_archive_file(tmp_path / "archive", "2", [valid_line, "{}"])
    load = ArchiveLoad(spark, str(tmp_path)).run(archive)
    first_file = "clickstreams-1 a+b.json"
    second_file = "clickstreams-2.json"
    stored_df = load.outcomes().where("outcome = 'stored'").select("file_name")
    assert collect_sorted_rows(stored_df) == [
        (first_file,),
        (first_file,),
        (second_file,),
    ]
    assert_same_rows(
        load.quarantine(),
        [
            (first_file, "", "broken"),
            (first_file, invalid_time_line, "no_time"),
            (second_file, "{}", "no_user"),
        ],
    )


def test_publish_reports_throughput(spark, tmp_path):
    report = publish(
        make_clicks_from_histories(spark, "1 2 3!"),
        FolderTopic(str(tmp_path / "topic")),
    )
    assert report.messages == 3 and report.per_second > 0


def test_export_replaces_previous_version_then_appends(spark, tmp_path):
    CsvExport(spark, str(tmp_path)).flush(make_clicks_from_histories(spark, "8 8 8"))
    export = CsvExport(spark, str(tmp_path))
    export.flush(make_clicks_from_histories(spark, "1!"))
    export.flush(click_log(spark, [(None,) * 5]))
    assert collect_sorted_rows(export.lines()) == [(",,,,",), ("0,1,,1,True",)]
    assert VersionedOutput(spark, str(tmp_path)).superseded() == [
        str(min(tmp_path.glob("edition-*")))
    ]
    for file in tmp_path.glob("edition-*/*.csv"):
        assert file.read_text().splitlines()[0] == ",".join(CLICK_FIELDS)


def test_running_counts_carry_over_open_paths_without_double_counting(spark, tmp_path):
    clicks = make_clicks_from_histories(
        spark, "1 2 3! 4", "1! _ _! 5!", "1 2! 1 _", "1! 1! 1!"
    )
    for cutoff_ms in (0, 0, 1000, 500, 2000):
        RunningPathCounts(spark, str(tmp_path)).load(clicks, cutoff_ms)
    table = RunningPathCounts(spark, str(tmp_path))
    with interrupted():
        table.load(clicks, LATEST_MS)
    table.load(clicks, LATEST_MS)
    assert_same_rows(
        table.counts(),
        [
            ([1], 4, 1, 2000),
            ([1, 2], 1, 0, 1000),
            ([1, 2, 3], 1, 0, 2000),
            ([4], 0, 1, None),
            ([5], 1, 0, 3000),
        ],
    )


def test_open_path_is_appended_without_reading_until_resolved(spark, tmp_path):
    clicks = make_clicks_from_histories(spark, "1 2 3 4!")
    table = RunningPathCounts(spark, str(tmp_path))
    table.load(clicks, 1000)
    (chunk_file,) = tmp_path.glob("*/tails/*/*.parquet")
    original_bytes = chunk_file.read_bytes()
    chunk_file.write_text("not Parquet")
    table.load(clicks, 2000)
    chunk_file.write_bytes(original_bytes)
    table.load(clicks)
    assert collect_sorted_rows(table.counts()) == [([1, 2, 3, 4], 1, 0, 3000)]


def test_stale_edit_does_not_overwrite_newer_edit_or_restore_deleted_page(
    spark, tmp_path
):
    sitemap = CurrentSitemap(spark, str(tmp_path))
    pages = spark.createDataFrame(
        [(1, [2]), (2, [1]), (3, None)], TABLE_SCHEMAS["site_pages"]
    )
    newer_edits = [(1, 1, 50, False, [3, None, 3]), (2, 2, 50, True, None)]
    older_edits = [
        (3, 1, 40, True, None),
        (4, 2, 40, False, [9]),
        (5, 4, 40, False, []),
    ]
    sitemap.start_from(pages)
    for edits in (newer_edits, older_edits, newer_edits):
        sitemap.merge(spark.createDataFrame(edits, TABLE_SCHEMAS["page_edits"]))
    assert collect_sorted_rows(sitemap.pages()) == [
        (1, [3, None, 3], 50),
        (3, None, None),
        (4, [], 40),
    ]
