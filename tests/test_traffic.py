"""Tests for page traffic spikes with edge-case clicks and skewed hours too large for one task."""

import duckdb

from casetrail.functions.clock import EARLIEST_MS, HOUR_MS, LATEST_MS
from casetrail.operators import pages
from casetrail.plans.catalog import sql_definitions
from casetrail.skew.sampling import SEGMENT_ROWS_SETTING
from casetrail.skew.tasks import in_bounded_tasks
from casetrail.sources.tables import TABLE_SCHEMAS, table_path
from tests.support import assert_same_rows


def test_deduplicates_event_ids_per_page_and_hour(spark):
    # Synthetic data: some rows share an event ID without being exact duplicates.
    rows = [
        (1, -1, 7, 0, 4, False),
        (1, -1, 7, 0, 4, False),
        (1, 0, 7, 0, 4, False),
        (1, 1, 8, 0, 4, False),
        (1, 0, None, 0, 5, None),
        (2, 2, 8, 0, 4, False),
        (None, 3, None, 0, 4, False),
        (None, 4, None, 0, 4, False),
        (3, None, 9, 0, 4, False),
        (4, 0, 9, 0, None, False),
        (5, LATEST_MS, 9, 0, 4, False),
        (6, EARLIEST_MS, 9, 0, 6, False),
    ]
    clicks_df = spark.createDataFrame(rows, TABLE_SCHEMAS["click_log"])
    expected = [
        (4, -HOUR_MS, 1, 1, 0),
        (4, 0, 3, 1, 1),
        (4, LATEST_MS - LATEST_MS % HOUR_MS, 1, 1, 0),
        (5, 0, 1, 0, 0),
        (6, None, 1, 1, 1),
    ]
    assert_same_rows(pages.traffic_spikes(clicks_df, min_visits=1), expected)


def test_skewed_hour_has_exact_counts_and_bounded_group_sizes(
    spark, configure, monkeypatch, tmp_path
):
    configure(SEGMENT_ROWS_SETTING, 500)
    click_log_dir = table_path(str(tmp_path), "click_log")
    group_sizes = []
    spark.range(30_000).union(spark.range(500)).selectExpr(
        "id AS event_id",
        f"if(id % 3 = 0, 30, id % 47) * {HOUR_MS} + id AS epochtime",
        "nullif(id % 1000, 0) AS userid",
        "if(id % 3 = 0, 7, id % 20) AS pageid_target",
    ).write.parquet(click_log_dir)

    def record_group_sizes(visits_df, *keys):
        group_sizes.extend(
            row["count"] for row in visits_df.groupBy(*keys).count().collect()
        )
        return in_bounded_tasks(visits_df, *keys)

    monkeypatch.setattr(pages, "in_bounded_tasks", record_group_sizes)
    clicks_relation = duckdb.connect().read_parquet(f"{click_log_dir}/*.parquet")
    expected = clicks_relation.query(
        "click_log", sql_definitions()["traffic_spikes"]
    ).fetchall()
    assert_same_rows(pages.traffic_spikes(spark.read.parquet(click_log_dir)), expected)
    assert max(group_sizes) < 500
