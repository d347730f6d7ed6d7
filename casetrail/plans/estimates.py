"""Queries for sketch-based estimates, model predictions and clustering."""

from pyspark.sql import DataFrame, SparkSession

from casetrail.models import embeddings, segments
from casetrail.models.abandonment import abandonment_risks
from casetrail.models.families import path_families
from casetrail.models.forecast import forecast_visits
from casetrail.models.next_page import guess_next_pages
from casetrail.models.recommender import recommend_solutions
from casetrail.operators import sketches
from casetrail.operators.clicks import filter_valid_clicks
from casetrail.plans.inputs import (
    click_log,
    load_paths_with_ids,
    load_paths,
    load_steps,
    load_steps_with_positions,
)
from casetrail.sources.ledger import publish_table
from casetrail.sources.scratch import new_scratch_path

# Train/test split at 2018-02-12 00:00 UTC. Models train on earlier data and predict from then on.
SPLIT_MS = 1_518_393_600_000


def approx_distinct_paths(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a sketch of each day's paths, and estimate distinct paths per day, week and overall."""
    daily_sketches = sketches.build_daily_path_sketches(
        load_paths_with_ids(spark, data_dir)
    )
    saved_sketches = publish_table(
        daily_sketches, output or new_scratch_path(spark, "sketches")
    )
    return sketches.estimate_distinct_paths(saved_sketches)


def approx_heavy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter paths in bounded memory, without counting every rare path."""
    return sketches.find_heavy_hitter_paths(load_steps_with_positions(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's percentiles of the time to resolution."""
    return sketches.estimate_duration_quantiles(load_paths(spark, data_dir))


def approx_page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customers per page over a rolling seven-day window."""
    return sketches.estimate_page_reach(click_log(spark, data_dir))


def next_page_model(
    spark: SparkSession, data_dir: str, split_ms: int = SPLIT_MS
) -> DataFrame:
    """Train a next-page model and predict the top three pages for each click from `split_ms` on."""
    return guess_next_pages(click_log(spark, data_dir), split_ms)


def abandonment_model(
    spark: SparkSession, data_dir: str, split_ms: int = SPLIT_MS
) -> DataFrame:
    """Predict the risk of abandonment at each unresolved click."""
    return abandonment_risks(click_log(spark, data_dir), split_ms)


def solution_recommender(
    spark: SparkSession, data_dir: str, split_ms: int = SPLIT_MS
) -> DataFrame:
    """Recommend to each known customer the ten pages most likely to resolve their next case."""
    return recommend_solutions(
        click_log(spark, data_dir).where(f"epochtime < {split_ms}")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by activity, success and pace."""
    return segments.segment_customers(
        segments.build_customer_profiles(click_log(spark, data_dir))
    )


def traffic_forecast(
    spark: SparkSession, data_dir: str, split_ms: int = SPLIT_MS
) -> DataFrame:
    """Forecast a week of hourly visits for each regularly visited page."""
    return forecast_visits(click_log(spark, data_dir), split_ms)


def page_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train page embeddings on the paths, and list the five most similar pages for each page."""
    contexts = embeddings.count_page_contexts(load_steps(spark, data_dir))
    neighbours = embeddings.similar_pages(
        embeddings.train_embeddings(contexts), contexts
    )
    return embeddings.add_isolated_pages(
        neighbours, filter_valid_clicks(click_log(spark, data_dir))
    )


def path_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the rare paths by similarity, with a representative path for each cluster."""
    return path_families(load_paths(spark, data_dir))
