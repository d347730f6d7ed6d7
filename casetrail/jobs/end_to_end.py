"""End-to-end pipeline from topic messages to daily Sankey flow rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_to_date

from casetrail.jobs.ranking import backfill
from casetrail.operators.flows import build_sankey_rows
from casetrail.sources.store import ClickStore
from casetrail.sources.topic import Topic
from casetrail.streaming.persistence import persist_messages


def build_daily_flows(spark: SparkSession, topic: Topic, root: str) -> DataFrame:
    """Persist pending messages, rank each day's paths, and build flow rows from the saved runs.

    Every stage is incremental, so the job can be rerun after an interruption at any stage or when
    new messages arrive.
    """
    store = ClickStore(spark, f"{root}/store")
    persist_messages(topic, store, f"{root}/checkpoint", drain=True).awaitTermination()
    run_date = try_to_date("run_id", "'year='yyyy'/month='MM'/day='dd")
    daily_runs = (
        backfill(store, root, "day")
        .read_all()
        .where(col("run_id").rlike(r"/day=\d\d$"))
    )
    return build_sankey_rows(
        daily_runs.select(run_date.alias("run_date"), "path", "path_count")
    )
