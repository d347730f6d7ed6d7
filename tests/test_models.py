"""Test models against simple baselines on a holdout week and on synthetic data."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from casetrail.functions.clock import HOUR_MS, WEEK_MS
from casetrail.models import embeddings, segments
from casetrail.models.abandonment import abandonment_risks
from casetrail.models.families import path_families
from casetrail.models.forecast import forecast_visits
from casetrail.models.next_page import guess_next_pages
from casetrail.models.recommender import recommend_solutions
from casetrail.operators.steps import build_path_steps
from casetrail.plans import estimates
from casetrail.plans.estimates import SPLIT_MS
from casetrail.skew.sampling import SEGMENT_ROWS_SETTING
from casetrail.sources.tables import read_table
from tests.support import (
    query_duckdb,
    assert_same_rows,
    make_clicks_from_histories,
    make_paths,
    collect_sorted_rows,
)

HOPS_CTE = """hops AS (SELECT DISTINCT * FROM click_log
                   WHERE userid + epochtime + pageid_origin + pageid_target IS NOT NULL)"""


def area_under_curve(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def get_top_keys(counts: Counter, limit: int) -> list:
    return sorted(counts, key=lambda key: (-counts[key], key))[:limit]


def generate_topic_walks(
    num_topics: int, pages: int, walks_per_topic: int, length: int
) -> list[list[int]]:
    """Generate random walks that start at hub page 0 and stay in one topic, e.g. pages 300-305."""
    rng = random.Random(3)
    offsets = [
        100 * topic
        for topic in range(1, num_topics + 1)
        for _ in range(walks_per_topic)
    ]
    return [
        [0, *(offset + rng.randrange(pages) for _ in range(length))]
        for offset in offsets
    ]


def test_next_page_model_beats_top_three_frequency_baseline(spark, data_dir):
    columns = "event_id, pageid_origin, pageid_target, epochtime"
    hops = query_duckdb(data_dir, f"WITH {HOPS_CTE} SELECT {columns} FROM hops")
    target_counts = defaultdict(Counter)
    for _, origin, target, time in hops:
        target_counts[origin][target] += time < SPLIT_MS
    baseline = {
        origin: get_top_keys(+counts, 3) for origin, counts in target_counts.items()
    }

    actual = estimates.next_page_model(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in actual], [hop[:3] for hop in hops if hop[3] >= SPLIT_MS]
    )
    assert all(len(set(row.guesses)) == len(row.guesses) == 3 for row in actual)
    hits = sum(row.pageid_target in row.guesses for row in actual)
    assert hits > sum(
        row.pageid_target in baseline[row.pageid_origin] for row in actual
    )


def test_next_page_predictions_are_empty_without_training_data(spark):
    predictions_df = guess_next_pages(
        make_clicks_from_histories(spark, "1 2"), split_ms=0
    )
    assert collect_sorted_rows(predictions_df) == [(1, 1, 2, [])]


def test_abandonment_model_auc_beats_page_rate_baseline(spark, data_dir):
    examples = query_duckdb(
        data_dir,
        """WITH {histories}
           SELECT event_id, coalesce(time_after - epochtime > 1800000, true),
                  pageid_target, epochtime
           FROM histories WHERE pageid_target IS NOT NULL AND case_status IS NOT TRUE""",
    )
    train_pdf = pd.DataFrame([e[1:3] for e in examples if e[3] < SPLIT_MS - 1_800_000])
    page_rate = defaultdict(train_pdf[0].mean, train_pdf.groupby(1)[0].mean())
    holdout = sorted(example for example in examples if example[3] >= SPLIT_MS)

    actual = sorted(estimates.abandonment_model(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [example[:2] for example in holdout]
    assert all(0 <= row.risk <= 1 for row in actual)
    labels = [row.abandoned for row in actual]
    baseline_auc = area_under_curve(
        [page_rate[example[2]] for example in holdout], labels
    )
    assert area_under_curve([row.risk for row in actual], labels) > baseline_auc


@pytest.mark.parametrize(
    ("predict", "column"), [(guess_next_pages, "guesses"), (abandonment_risks, "risk")]
)
def test_future_clicks_do_not_leak_into_predictions(spark, data_dir, predict, column):
    clicks_df = read_table(spark, data_dir, "click_log")
    truncated_df = predict(
        clicks_df.where(F.col("epochtime") < SPLIT_MS + WEEK_MS // 2), SPLIT_MS
    )
    full_df = predict(clicks_df, SPLIT_MS).join(
        truncated_df.select("event_id"), "event_id"
    )
    compare_cols = ["event_id", column]
    assert_same_rows(
        truncated_df.select(compare_cols), full_df.select(compare_cols), 1e-6
    )


def test_recommendations_are_personalized_and_no_worse_than_popularity_baseline(
    spark, data_dir
):
    clicks = query_duckdb(
        data_dir,
        f"""SELECT DISTINCT userid, pageid_target, case_status IS TRUE, epochtime < {SPLIT_MS}
            FROM click_log WHERE userid + epochtime + pageid_target IS NOT NULL""",
    )
    train_pages = {page for _, page, _, is_train in clicks if is_train}
    holdout_pairs = {
        (user, page)
        for user, page, resolved, is_train in clicks
        if resolved and not is_train
    }
    baseline = get_top_keys(
        Counter(
            page for _, page, resolved, is_train in clicks if resolved and is_train
        ),
        10,
    )

    actual = estimates.solution_recommender(spark, data_dir).collect()
    assert sorted(row.userid for row in actual) == sorted(
        {c[0] for c in clicks if c[3]}
    )
    assert all(
        len(row.pages) == len(set(row.pages) & train_pages) == 10 for row in actual
    )
    assert len({tuple(row.pages) for row in actual}) > len(actual) / 2
    hits = sum(
        (row.userid, page) in holdout_pairs for row in actual for page in row.pages
    )
    assert hits >= sum(
        (row.userid, page) in holdout_pairs for row in actual for page in baseline
    )


def test_all_pages_are_recommended_when_there_are_fewer_than_ten(spark):
    pages_by_user = dict(
        recommend_solutions(
            make_clicks_from_histories(spark, "1 2! 2! 2!", "_ 3! 3! 3!")
        ).collect()
    )
    assert (pages_by_user[1][0], pages_by_user[2][0]) == (2, 3)
    assert sorted(pages_by_user[1]) == sorted(pages_by_user[2]) == [1, 2, 3]


def test_segment_inertia_is_no_worse_than_single_feature_quartiles(spark, any_dir):
    profiles_sql = """WITH {histories}
        SELECT userid, count(*), count(*) FILTER (case_status) / count(*),
               coalesce(avg(ln(1 + (epochtime - time_before) / 1000))
                        FILTER (epochtime - time_before <= 1800000), 0)
        FROM histories GROUP BY userid"""
    actual = sorted(estimates.customer_segments(spark, any_dir).collect())
    assert_same_rows([row[:4] for row in actual], query_duckdb(any_dir, profiles_sql))

    features = np.array(
        [(np.log(row.click_count), row.resolve_share, row.pace) for row in actual]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(4)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    def compute_inertia(labels) -> float:
        return compute_squared_distances(labels)[np.arange(len(features)), labels].sum()

    labels = np.array([row.segment_no - 1 for row in actual])
    quartiles = [
        col.argsort(kind="stable").argsort() * 4 // len(features) for col in features.T
    ]
    assert (compute_squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.95
    assert compute_inertia(labels) <= min(map(compute_inertia, quartiles))


def test_identical_customers_share_one_segment(spark):
    profiles_df = segments.build_customer_profiles(
        make_clicks_from_histories(spark, *["1 2 3!"] * 7)
    )
    assert {
        row.segment_no for row in segments.segment_customers(profiles_df).collect()
    } == {1}


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    hourly_sql = """SELECT pageid_target, epochtime // 3600000 * 3600000, count(DISTINCT event_id)
                FROM click_log WHERE pageid_target + epochtime IS NOT NULL GROUP BY ALL"""
    visits, train_visits = Counter(), Counter()
    for page, hour, count in query_duckdb(data_dir, hourly_sql):
        visits[page, hour] = count
        train_visits[page] += count * (SPLIT_MS - 3 * WEEK_MS <= hour < SPLIT_MS)
    holdout_hours = range(SPLIT_MS, SPLIT_MS + WEEK_MS, HOUR_MS)
    eligible_pages = [page for page in train_visits if train_visits[page] >= 100]
    expected = [
        (page, hour, visits[page, hour])
        for page in eligible_pages
        for hour in holdout_hours
    ]

    forecasts = estimates.traffic_forecast(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in forecasts], expected)
    assert all(row.forecast >= 0 for row in forecasts)
    naive_error = sum(
        (n - visits[page, hour - WEEK_MS]) ** 2 for page, hour, n in expected
    )
    assert sum((row.actual - row.forecast) ** 2 for row in forecasts) < naive_error


def test_holdout_week_does_not_leak_into_forecast(spark, data_dir):
    clicks_df = read_table(spark, data_dir, "click_log")
    train_only_df = forecast_visits(
        clicks_df.where(F.col("epochtime") < SPLIT_MS), SPLIT_MS
    )
    assert_same_rows(
        train_only_df.drop("actual"),
        forecast_visits(clicks_df, SPLIT_MS).drop("actual"),
    )


def test_similar_pages_share_a_topic_and_include_interchangeable_pages(spark):
    # Pages 7 and 8 never co-occur, but they appear in identical contexts.
    walks = (
        generate_topic_walks(12, 7, 40, 6)
        + [[50, 51, page, 52, 53] for page in (7, 8)] * 30
    )
    clicks_df = make_clicks_from_histories(
        spark, *(" ".join(map(str, walk)) for walk in walks)
    )
    contexts_df = embeddings.count_page_contexts(build_path_steps(clicks_df))
    vectors_df = embeddings.train_embeddings(contexts_df, size=16)
    actual = embeddings.similar_pages(vectors_df, contexts_df).collect()
    neighbors = {row.pageid: row.similar_pages for row in actual}
    same_topic = [
        a // 100 == b // 100 for a in neighbors if a >= 100 for b in neighbors[a]
    ]
    assert np.mean(same_topic) > 0.95
    assert (neighbors[7][0], neighbors[8][0]) == (8, 7)


def test_similar_pages_have_high_recall_against_brute_force_search(spark, data_dir):
    actual = estimates.page_embeddings(spark, data_dir).collect()
    visited_pages = query_duckdb(
        data_dir, "WITH {paths} SELECT DISTINCT unnest(path) FROM paths"
    )
    assert sorted(row[:1] for row in actual) == sorted(visited_pages)
    assert all(row.similar_pages == [] for row in actual if row.vector is None)
    embedded_rows = [row for row in actual if row.vector]
    pages = np.array([row.pageid for row in embedded_rows])
    vectors = np.array([row.vector for row in embedded_rows])
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-4)
    cosine_similarities = vectors @ vectors.T - 3 * np.eye(len(pages))
    hits = []
    for row, scores in zip(embedded_rows, cosine_similarities):
        score_by_page = dict(zip(pages, scores))
        assert row.similarities == pytest.approx(
            [score_by_page[p] for p in row.similar_pages], abs=1e-4
        )
        hits += [page in row.similar_pages for page in pages[np.argsort(-scores)[:5]]]
    assert np.mean(hits) > 0.85


def test_paths_form_few_single_topic_clusters(spark):
    actual = path_families(
        make_paths(spark, [*generate_topic_walks(10, 6, 60, 7), [1, 2, 3]])
    ).collect()
    for row in actual:
        assert (
            json.loads(row.path_text)[1] // 100
            == json.loads(row.typical_text)[1] // 100
        )
    assert len({row.cluster_id for row in actual}) <= 40
    assert [row.cluster_size for row in actual if row.path_text == "[1, 2, 3]"] == [1]


def test_rare_paths_are_similar_to_their_cluster_representative(spark, any_dir):
    rare_paths_sql = "WITH {paths} SELECT path::VARCHAR, count(*) AS n FROM paths GROUP BY path HAVING n < 10"
    actual = estimates.path_clusters(spark, any_dir).collect()
    assert_same_rows([row[:2] for row in actual], query_duckdb(any_dir, rare_paths_sql))
    cluster_by_path = {row.path_text: row.cluster_id for row in actual}
    cluster_sizes = Counter(cluster_by_path.values())
    for row in actual:
        pages = set(json.loads(row.path_text))
        typical_pages = set(json.loads(row.typical_text))
        assert row.similarity == pytest.approx(
            len(pages & typical_pages) / len(pages | typical_pages)
        )
        assert row.similarity >= 0.4
        assert cluster_by_path[row.typical_text] == row.cluster_id
        assert row.cluster_size == cluster_sizes[row.cluster_id]
    assert len(cluster_sizes) < 0.7 * len(actual)


def test_recommendations_are_unchanged_when_hot_key_is_split_across_tasks(
    spark, configure
):
    hot_user_history = " ".join(f"{page}!" for page in range(90))
    clicks_df = make_clicks_from_histories(
        spark, hot_user_history, "1 2! 2!", "7 3! 3! 3!"
    )
    expected = recommend_solutions(clicks_df).collect()
    configure(SEGMENT_ROWS_SETTING, 16)
    assert len(expected) == 3
    assert_same_rows(recommend_solutions(clicks_df), expected)
