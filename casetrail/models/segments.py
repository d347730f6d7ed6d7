"""Segment customers by activity, resolution rate and pace using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, count, expr, lit

from casetrail.functions.clock import IDLE_MS, SECOND_MS, elapsed_ms
from casetrail.operators.clicks import deduplicate_histories
from casetrail.skew.windows import lag
from casetrail.sources.scratch import ScratchTable

_FEATURE_EXPRESSIONS = ("ln(click_count)", "resolve_share", "pace")

# A standard deviation below this is floating-point noise in a constant feature.
_SPREAD_EPSILON = 1e-12


def build_customer_profiles(clicks: DataFrame, idle_ms: int = IDLE_MS) -> DataFrame:
    """Compute each user's click count, resolution rate and `pace` (mean log of non-idle gaps)."""
    lagged_clicks = (
        deduplicate_histories(clicks).with_windows(time_before=lag("epochtime")).rows
    )
    log_gap = f"if(gap_ms <= {idle_ms}, log1p(gap_ms / {SECOND_MS}), NULL)"
    return (
        lagged_clicks.withColumn("gap_ms", elapsed_ms("time_before", "epochtime"))
        .groupBy("userid")
        .agg(
            expr("count(*) AS click_count"),
            expr("count_if(case_status) / count(*) AS resolve_share"),
            expr(f"coalesce(avg({log_gap}), 0) AS pace"),
        )
    )


def segment_customers(
    profiles: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster on standardised features and add `segment_no`, where 1 is the least active."""
    table = ScratchTable(
        profiles,
        users=count("*"),
        means=array(*(expr(f"avg({feature})") for feature in _FEATURE_EXPRESSIONS)),
        spreads=array(
            *(expr(f"stddev_pop({feature})") for feature in _FEATURE_EXPRESSIONS)
        ),
    )
    if not table.measured["users"]:
        return table.rows.withColumn("segment_no", lit(1))
    scaled = [
        (expr(feature) - mean) / stddev if stddev > _SPREAD_EPSILON else lit(0.0)
        for feature, mean, stddev in zip(
            _FEATURE_EXPRESSIONS, table.measured["means"], table.measured["spreads"]
        )
    ]
    features = table.rows.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(features)
    activity = [centre[0] for centre in model.clusterCenters()]
    clusters_by_activity = sorted(range(len(activity)), key=activity.__getitem__)
    segment_no = array_position(lit(clusters_by_activity), col("prediction")).cast(
        "int"
    )
    return model.transform(features).select(
        *profiles.columns, segment_no.alias("segment_no")
    )
