"""Test the hourly partition quality report on malformed values and heavily duplicated rows."""

from casetrail.operators import quality
from casetrail.skew.sampling import SEGMENT_ROWS_SETTING
from casetrail.skew.tasks import in_bounded_tasks
from tests.support import collect_sorted_rows, make_stored_clicks


def test_duplicates_require_identical_raw_text(spark):
    # All of these values, including the malformed ones, are synthetic test data.
    parsable = ["7", "07", "+7", " 7", "7 ", "0", "-0"]
    unparsable = [None, "", "None", "7x", "7.0", "\t7", str(2**63)]
    click = ["1", "2", "3", "4", "False"]
    rows = [
        [*click[:n], text, *click[n + 1 :]]
        for n in range(4)
        for text in parsable + unparsable
    ]
    rows += [[*click[:4], flag] for flag in ("True", "true", "N", "maybe", None)]
    assert collect_sorted_rows(
        quality.build_partition_quality_report(make_stored_clicks(spark, 2 * rows))
    ) == [
        ("1970/01/01/00", 108, 0, 14, 14, 14, 4, 2, 54, 0),
        ("none/none/none/none", 14, 14, 0, 0, 0, 0, 0, 7, 0),
    ]


def test_copy_in_wrong_partition_counts_as_misfiled_not_duplicate(spark):
    stored_df = make_stored_clicks(spark, [(1, 2, 3, 4, True)])
    misfiled_df = stored_df.replace("00", "05", "hour")
    report_df = quality.build_partition_quality_report(
        stored_df.union(misfiled_df)
    ).select("folder", "repeats", "misfiled")
    assert collect_sorted_rows(report_df) == [
        ("1970/01/01/00", 0, 0),
        ("1970/01/01/05", 0, 1),
    ]


def test_hot_keys_are_counted_exactly_without_shuffle_skew(
    spark, configure, monkeypatch
):
    configure(SEGMENT_ROWS_SETTING, 200)
    group_sizes = []

    def record_group_sizes(clicks_df, *keys):
        group_sizes.extend(
            row["count"] for row in clicks_df.groupBy(*keys).count().collect()
        )
        return in_bounded_tasks(clicks_df, *keys)

    monkeypatch.setattr(quality, "in_bounded_tasks", record_group_sizes)
    null_rows = 2000 * [5 * [None]]
    hot_user_rows = [(n % 1500, 7, 3, 4, False) for n in range(2000)]
    other_rows = [(1, 100 + n % 900, 3, 4, False) for n in range(1000)]
    assert collect_sorted_rows(
        quality.build_partition_quality_report(
            make_stored_clicks(spark, null_rows + hot_user_rows + other_rows)
        )
    ) == [
        ("1970/01/01/00", 3000, 0, 0, 0, 0, 0, 0, 600, 0),
        ("none/none/none/none", 2000, 2000, 2000, 2000, 2000, 2000, 0, 1999, 0),
    ]
    assert max(group_sizes) == 2
