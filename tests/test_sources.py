"""Tests for messages, topics, the click store, saved runs and state. Malformed data is synthetic."""

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from casetrail.functions.text import parse_flag, parse_integer
from casetrail.operators.clicks import cast_clicks
from casetrail.sources import files, scratch
from casetrail.sources.archive import read_archive
from casetrail.sources.ledger import VersionedOutput, publish_table
from casetrail.sources.messages import encode_messages, extract_fields
from casetrail.sources.rewrites import RewriteLog
from casetrail.sources.runs import RUN_SCHEMA, RunStore, UnknownRunError
from casetrail.sources.state import SavedState, TableSpec, sum_by
from casetrail.sources.store import (
    FORMAT_OPTIONS,
    ClickStore,
    folder_name,
    add_folder_columns,
)
from casetrail.sources.tables import CLICK_FIELDS
from casetrail.sources.topic import FolderTopic, KafkaTopic, open_topic
from tests.awkward_tables import MIDNIGHT_MS
from tests.support import (
    assert_same_rows,
    click_log,
    interrupted,
    make_message_json,
    collect_sorted_rows,
    make_stored_clicks,
)

RANKING_SCHEMA = "rank_no int, path array<bigint>, path_count bigint"


def parse_texts(spark, cases: dict, parser) -> dict:
    text_df = spark.createDataFrame([(text,) for text in cases], "text string")
    return dict(text_df.select("text", parser("text")).collect())


def test_parse_integer_accepts_only_plain_integers(spark):
    valid_cases = {" -007 ": -7, "+5": 5, "0" * 30 + "1": 1, str(2**63 - 1): 2**63 - 1}
    invalid_texts = [
        None,
        "",
        "None",
        "12x",
        "1.5",
        "1e3",
        "\t4",
        "4\n",
        "٣",
        "+",
        "- 1",
        str(2**63),
    ]
    cases = valid_cases | dict.fromkeys(invalid_texts)
    assert parse_texts(spark, cases, parse_integer) == cases


def test_parse_flag_ignores_case_and_surrounding_spaces(spark):
    cases = {" YES ": True, "t": True, "1": True, "False": False, "n": False}
    cases |= dict.fromkeys([None, "", "maybe", "true\t", "01"])
    assert parse_texts(spark, cases, parse_flag) == cases


def test_extract_fields_requires_single_complete_json_object(spark):
    cases = {
        '{"userid": " 7 "}': " 7 ",
        ' {"userid": 7} ': "7",
        '{"userid": true, "context": {"userid": "1"}}': "true",
        '{"userid": "a\\"\\u00e9"}': 'a"é',
    }
    malformed = [
        '{"userid": "7"',
        '{"userid": "7"} x',
        '{"userid": "7"},{}',
        "{'userid': '7'}",
    ]
    malformed += [
        '[{"userid": "7"}]',
        '{"userid": "7"},null]',
        '{"userid": "7"}{}',
        "",
        None,
    ]
    valid_json = make_message_json(1, 7, 0, 4, True)
    cases |= {
        valid_json: "7",
        valid_json.replace('"7"', '""'): "",
        valid_json.replace("7", r"\u0037"): "7",
    }
    malformed += [
        '{"userid": "7"},{"userid":"1"}]',
        valid_json[:-1],
        f"{valid_json}}}",
        f"x{valid_json}",
    ]
    cases |= dict.fromkeys([*malformed, '{"UserId": "7"}', '{"userid": null}'])
    text_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(extract_fields(text_df, "text").select("text", "userid").collect())
        == cases
    )


def test_clicks_round_trip_through_message_encoding(spark):
    clicks_df = click_log(
        spark, [(5, 2**40, 0, -1, True), (None, None, None, None, None)]
    )
    messages_df = encode_messages(clicks_df)
    for key, value in messages_df.collect():
        assert (
            json.dumps(json.loads(value)) == value
            and json.loads(value)["userid"] == key
        )
    decoded_df = cast_clicks(extract_fields(messages_df, "msg_value"))
    assert_same_rows(decoded_df.select(*CLICK_FIELDS), clicks_df.select(*CLICK_FIELDS))


def test_open_topic_parses_kafka_and_folder_uris():
    kafka_topic = KafkaTopic("a:9092,b:9092", "clicks", {"startingOffsets": "earliest"})
    assert (
        open_topic("kafka://a:9092,b:9092?startingOffsets=earliest", "clicks")
        == kafka_topic
    )
    assert open_topic("hdfs://node/topics/", "clicks") == FolderTopic(
        "hdfs://node/topics/clicks"
    )


def test_kafka_read_options_set_min_partitions_and_apply_overrides(spark):
    options = KafkaTopic(
        "a:9092", "clicks", {"startingOffsets": "latest"}
    ).read_options(spark)
    assert (options["subscribe"], options["startingOffsets"]) == ("clicks", "latest")
    assert int(options["minPartitions"]) == spark.sparkContext.defaultParallelism


def test_converts_kafka_records_to_messages(spark):
    records_df = spark.sql(
        "SELECT binary('7') key, binary('{}') value, 3L offset, now() timestamp"
    )
    assert collect_sorted_rows(
        KafkaTopic.as_messages(records_df).drop("received_at")
    ) == [(3, "7", "{}")]


def test_folder_topic_offsets_increase_across_sends(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for key in "ab":
        topic.send(
            spark.range(5).selectExpr(f"'{key}' AS msg_key", "string(id) AS msg_value")
        )
    key_by_offset = dict(topic.read(spark).select("msg_offset", "msg_key").collect())
    assert (
        "".join(key_by_offset[offset] for offset in sorted(key_by_offset))
        == "aaaaabbbbb"
    )


def test_partition_paths_use_utc_hours_from_1970_to_9999(spark):
    cases = {
        "0": "year=1970/month=01/day=01/hour=00",
        str(MIDNIGHT_MS - 1): "year=2018/month=02/day=12/hour=23",
        "253402300799999": "year=9999/month=12/day=31/hour=23",
    } | dict.fromkeys(["-1", "253402300800000", "soon", None])
    result_df = add_folder_columns(
        spark.createDataFrame([(ts,) for ts in cases], "epochtime string")
    )
    assert dict(result_df.select("epochtime", folder_name()).collect()) == cases


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_strings_round_trip_in_every_file_format(spark, tmp_path, file_format):
    rows = [
        (MIDNIGHT_MS, " 7 ", "", None, 'a,"b"\nc\\'),
        (None,) * 5,
        ("#", "é", "\r", "\\", "x"),
    ]
    clicks_df = make_stored_clicks(
        spark, [*rows, (r"\N", r"\\N", "N", r"\N ", "\\N\n")]
    )
    assert_same_rows(
        ClickStore(spark, str(tmp_path), file_format).append(clicks_df).read(),
        clicks_df,
    )


def test_read_hours_prunes_partitions_outside_range(spark, tmp_path):
    timestamps = {hour: MIDNIGHT_MS + hour * 3_600_000 for hour in range(-3, 3)}
    clicks_df = make_stored_clicks(
        spark, [(ts, hour, 0, 0, True) for hour, ts in timestamps.items()]
    )
    store = ClickStore(spark, str(tmp_path)).append(clicks_df)
    for excluded_partition in ("day=12/hour=21", "day=13/hour=02"):
        (
            tmp_path / "year=2018/month=02" / excluded_partition / "broken.parquet"
        ).write_text("not Parquet")
    result_df = store.read_hours(datetime(2018, 2, 12, 22), datetime(2018, 2, 13, 1))
    assert sorted(int(row.userid) for row in result_df.collect()) == [-2, -1, 0, 1]
    assert store.read("year=2017").count() == 0


@pytest.mark.parametrize(
    "target", ["", "month=02", "year=2018/day=13", "year=2018/../x"]
)
def test_store_rejects_malformed_partition_path(spark, tmp_path, target):
    with pytest.raises(ValueError, match="not of the form"):
        ClickStore(spark, str(tmp_path)).read(target)


def test_read_archive_filters_files_by_target_time(spark, tmp_path):
    for name in (
        "clickstreams-20180130T06-1.json",
        "clickstreams-20180131T06-1.json",
        "notes",
    ):
        (tmp_path / name).write_text(f"{name}\n\n")
    lines_df = read_archive(spark, str(tmp_path), "20180130")
    assert collect_sorted_rows(lines_df) == [
        ("",),
        ("clickstreams-20180130T06-1.json",),
    ]
    assert read_archive(spark, str(tmp_path), "2017").count() == 0


def test_multi_file_run_is_listed_once_and_read_in_full(spark, tmp_path):
    run_dir = tmp_path / "year=2018"
    run_dir.mkdir()
    (run_dir / "part-0.json").write_text(
        '{"value":[4],"count":2}\n{"value":[],"count":1}\n'
    )
    (run_dir / "part-1.json").write_text('{"value":[4,9],"count":7}\n')
    (run_dir / "notes.txt").write_text('{"value":[1],"count":99}\n')
    run_store = RunStore(spark, str(tmp_path))
    run_store.save(
        "year=2018/month=02", spark.createDataFrame([(1, [5], 3)], RANKING_SCHEMA)
    )
    assert collect_sorted_rows(run_store.summary()) == [
        ("year=2018", 3, 10),
        ("year=2018/month=02", 1, 3),
    ]
    assert collect_sorted_rows(run_store.read("year=2018")) == [
        (1, [4, 9], 7),
        (2, [4], 2),
        (3, [], 1),
    ]


@pytest.mark.parametrize("run_id", ["year=1999", "../elsewhere", "*"])
def test_reading_unknown_run_raises(spark, tmp_path, run_id):
    with pytest.raises(UnknownRunError):
        RunStore(spark, str(tmp_path)).read(run_id)


@pytest.mark.parametrize("newer", [[(1, [2], 1)], []])
def test_resaving_run_supersedes_previous_version(spark, tmp_path, newer):
    run_store = RunStore(spark, str(tmp_path))
    for ranking in ([(1, [1], 5), (2, [2], 4)], newer):
        run_store.save("year=2018", spark.createDataFrame(ranking, RANKING_SCHEMA))
    (superseded_path,) = RewriteLog(spark, str(tmp_path)).superseded()
    Path(superseded_path).touch()
    assert collect_sorted_rows(run_store.read("year=2018")) == newer
    assert run_store.summary().count() == len(newer)


def test_appended_run_is_read_in_full_until_overwrite_commits(spark, tmp_path):
    for rows in ([([1], 5), ([2], 4)], [([3], 2)]):
        spark.createDataFrame(rows, RUN_SCHEMA).write.mode("append").json(
            f"{tmp_path}/year=2018"
        )
    run_store = RunStore(spark, str(tmp_path))
    new_ranking = [(1, [7], 1)]
    with interrupted():
        run_store.save(
            "year=2018", spark.createDataFrame([(1, [6], 1)], RANKING_SCHEMA)
        )
    assert collect_sorted_rows(run_store.summary()) == [("year=2018", 3, 11)]
    run_store.save("year=2018", spark.createDataFrame(new_ranking, RANKING_SCHEMA))
    assert collect_sorted_rows(run_store.read("year=2018")) == new_ranking


def test_interrupted_publish_keeps_current_version(spark, tmp_path):
    def write_then_fail(output_dir: str) -> None:
        spark.range(9).write.parquet(output_dir)
        raise InterruptedError

    publish_table(spark.range(2), str(tmp_path))
    versioned_output = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        versioned_output.publish(write_then_fail)
    assert spark.read.parquet(versioned_output.current()).count() == 2


def open_state(spark, root: Path) -> SavedState:
    totals_spec = TableSpec("key bigint, total bigint", sum_by("key"))
    return SavedState(
        spark, str(root), totals=totals_spec, log=TableSpec("batch_no bigint")
    )


def test_saved_state_aggregates_and_compacts_batches(spark, tmp_path):
    state = open_state(spark, tmp_path)
    single_row_df = spark.range(1, numPartitions=1).selectExpr(
        "id AS key", "1 AS total"
    )
    for batch_id in range(18):
        with state.batch(state.latest(), batch_id) as batch:
            batch.write("totals", single_row_df)
            if batch_id % 6 == 0:
                batch.write("log", single_row_df)
    snapshot = open_state(spark, tmp_path).latest()
    assert collect_sorted_rows(snapshot.read("totals")) == [(0, 18)]
    assert_same_rows(snapshot.read("log"), [(0,), (6,), (12,)])
    assert len(snapshot.folders) == 4


def test_interrupted_batch_leaves_state_unchanged(spark, tmp_path):
    state = open_state(spark, tmp_path)
    with pytest.raises(InterruptedError), state.batch(state.latest(), 0) as batch:
        batch.write("log", spark.range(1))
        raise InterruptedError
    assert state.latest().is_empty and state.latest().read("log").count() == 0


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope() as retain:
        scoped_files = scratch.materialize(outer_df).inputFiles()
        result_df = retain(outer_df)
    assert scoped_files and not any(files.exists(spark, file) for file in scoped_files)
    assert outer_df.count() == result_df.count() == 1


def test_operator_deletes_scratch_tables_not_referenced_by_result(spark):
    materialized_dfs = []

    @scratch.frees_scratch
    def run_operator():
        materialized_dfs.append(scratch.materialize(spark.range(2)))
        materialized_dfs.append(scratch.materialize(materialized_dfs[0]))
        return materialized_dfs[1].union(scratch.materialize(spark.range(0)))

    assert run_operator().count() == 2
    assert [files.exists(spark, df.inputFiles()[0]) for df in materialized_dfs] == [
        False,
        True,
    ]


def fake_session(master: str, conf: dict) -> SimpleNamespace:
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_tables_use_configured_checkpoint_dir():
    session = fake_session("yarn", {scratch.CHECKPOINT_SETTING: "hdfs://node/shared"})
    assert scratch.get_shared_folder(session) == "hdfs://node/shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://node:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_scratch_dir(master):
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_folder(fake_session(master, {}))
