"""Predict customer abandonment at each unresolved click.

The logistic regression uses the page's abandonment rate, the customer's prior abandonment rate and
click count, and the time since the previous click. Only the label uses future events.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from casetrail.functions.clock import IDLE_MS, SECOND_MS, elapsed_ms
from casetrail.operators.clicks import deduplicate_histories, is_resolving_click
from casetrail.skew.joins import SkewJoiner
from casetrail.skew.windows import lead, lag, running_sum
from casetrail.sources.scratch import ScratchTable

# Pseudocount used to smooth page and user abandonment rates towards the site-wide rate.
_PRIOR_CLICKS = 50

# Rapid clicks signal abandonment, so bucket the time since the previous click at these thresholds.
_GAP_THRESHOLDS_S = (2, 6, 20, 60)


def abandonment_risks(
    clicks: DataFrame,
    split_ms: int,
    idle_ms: int = IDLE_MS,
    max_training_rows: int = 10_000_000,
) -> DataFrame:
    """Return the predicted `risk` and actual label for each unresolved click from `split_ms` on.

    Training stops `idle_ms` before the split, so no training label depends on a later click. Page
    and user rates use the unsampled clicks. If there are more than `max_training_rows` examples,
    the model's few coefficients are fitted on a deterministic sample of roughly that size.
    """
    is_training = col("epochtime") < split_ms - idle_ms
    examples = ScratchTable(
        _build_examples(clicks, idle_ms).withColumn("is_training", is_training),
        rate=expr("avg(if(is_training, int(abandoned), NULL))"),
        size=count_if("is_training"),
    )
    is_test = col("epochtime") >= split_ms
    site_rate = examples.measured["rate"] or 0.0
    if site_rate in (0, 1):
        test_df = examples.rows.where(is_test)
        return test_df.select("event_id", "abandoned", lit(site_rate).alias("risk"))

    page_stats = (
        examples.rows.where("is_training")
        .groupBy("pageid")
        .agg(
            expr("count(*) AS page_clicks"), expr("count_if(abandoned) AS page_losses")
        )
    )
    enriched_df = SkewJoiner(examples.rows, "pageid").join(page_stats, "left")
    features = [expr(feature) for feature in _feature_expressions(site_rate, idle_ms)]
    is_sampled = (
        pmod(xxhash64("event_id"), lit(examples.measured["size"])) < max_training_rows
    )
    risk = _fit(enriched_df.where(col("is_training") & is_sampled), features)
    return enriched_df.where(is_test).select(
        "event_id", "abandoned", risk.alias("risk")
    )


def _fit(training_df: DataFrame, features: list[Column]) -> Column:
    """Fit a logistic regression and return the predicted risk as a column expression."""
    label = expr("double(abandoned) AS label")
    examples = ScratchTable(
        training_df.select(label, array(*features).alias("features"))
    )
    estimator = LogisticRegression(regParam=0.005, maxIter=25, tol=1e-4)
    model = estimator.fit(
        examples.rows.withColumn("features", array_to_vector("features"))
    )
    examples.discard()
    weighted_terms = (
        float(weight) * value for weight, value in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-sum(weighted_terms, model.intercept)))


def _build_examples(clicks: DataFrame, idle_ms: int) -> DataFrame:
    click = struct("epochtime", (~is_resolving_click()).alias("was_open"))
    histories = (
        deduplicate_histories(clicks)
        .with_windows(before=lag(click), next_time=lead("epochtime"))
        .with_columns(
            gap_ms=elapsed_ms("before.epochtime", "epochtime"),
            silence_ms=elapsed_ms("epochtime", "next_time"),
        )
        .with_windows(
            user_clicks=running_sum(expr("if(before.was_open, 1, 0)")),
            user_losses=running_sum(
                expr(f"if(before.was_open AND gap_ms > {idle_ms}, 1, 0)")
            ),
        )
    )
    return histories.rows.where(
        ~is_resolving_click() & col("pageid_target").isNotNull()
    ).selectExpr(
        "event_id",
        "epochtime",
        "pageid_target AS pageid",
        "case_status IS NULL AS lacks_flag",
        "gap_ms",
        "user_clicks",
        "user_losses",
        f"coalesce(silence_ms > {idle_ms}, true) AS abandoned",
    )


def _feature_expressions(site_rate: float, idle_ms: int) -> list[str]:
    def smoothed_log_rate(abandons: str, clicks: str) -> str:
        return f"ln(({abandons} + {_PRIOR_CLICKS * site_rate}D) / ({clicks} + {_PRIOR_CLICKS}))"

    # Use leave-one-out page rates for training clicks to prevent target leakage.
    other_abandons = "coalesce(page_losses, 0) - int(is_training AND abandoned)"
    other_clicks = "coalesce(page_clicks, 0) - int(is_training)"
    thresholds_ms = [*(seconds * SECOND_MS for seconds in _GAP_THRESHOLDS_S), idle_ms]
    return [
        smoothed_log_rate(other_abandons, other_clicks),
        smoothed_log_rate("user_losses", "user_clicks"),
        "ln(1 + user_clicks)",
        "double(lacks_flag)",
        *(f"if(gap_ms <= {threshold}, 1D, 0D)" for threshold in thresholds_ms),
    ]
