"""Streaming ingestion from the topic to files, as raw messages or deduplicated clicks."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from casetrail.sources.messages import DECODED_SCHEMA, decode_clicks, extract_fields
from casetrail.sources.scratch import materialize
from casetrail.sources.state import Snapshot, TableSpec, partition_by_hour
from casetrail.sources.store import ClickStore, add_folder_columns
from casetrail.sources.tables import CLICK_FIELDS
from casetrail.sources.topic import Topic
from casetrail.streaming.job import MessageJob, has_trusted_time, start_query


def persist_messages(
    topic: Topic, store: ClickStore, checkpoint: str, drain: bool = False
) -> StreamingQuery:
    """Append each message's five fields, as strings, to the hourly partition for its event time.

    Nothing is filtered. Late messages go to their event-time partition, and those with an unparseable
    time go to Spark's default partition. Writes are exactly-once across restarts from one checkpoint.
    """
    raw_clicks = extract_fields(topic.stream(store.spark), "msg_value").select(
        *CLICK_FIELDS
    )
    return start_query(
        store.stream_writer(add_folder_columns(raw_clicks), checkpoint), drain
    )


class DistinctClicks(MessageJob):
    """Deduplicates clicks on their decoded fields and appends each once to `passed_on`.

    Duplicates share an event time, so a batch is compared only with stored clicks from the same hours,
    and read order does not matter. Clicks with untrusted event times are quarantined in `set_aside`.
    """

    tables = {
        "passed_on": TableSpec(
            "epochtime bigint, userid bigint, pageid_origin bigint, pageid_target bigint, "
            "case_status boolean",
            part=partition_by_hour("epochtime"),
        ),
        "set_aside": TableSpec(DECODED_SCHEMA),
    }

    def _process(self, messages: DataFrame, snapshot: Snapshot, batch_no: int) -> None:
        clicks = materialize(decode_clicks(messages))
        trusted = clicks.where(has_trusted_time()).select(*CLICK_FIELDS)
        incoming = trusted.distinct()
        existing = snapshot.read("passed_on", near=trusted)
        is_duplicate = [
            incoming[field].eqNullSafe(existing[field]) for field in CLICK_FIELDS
        ]
        with self._state.batch(snapshot, batch_no) as batch:
            batch.write("passed_on", incoming.join(existing, is_duplicate, "anti"))
            batch.write("set_aside", clicks.where(~has_trusted_time()))

    def result(self) -> DataFrame:
        return self.table("passed_on")
