"""Daily backlog of open service requests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, explode, lit, to_date, when

from citydesk.operators.frames import union_all
from citydesk.operators.ordering import pair_with_previous_row
from citydesk.operators.topics import topic_memberships
from citydesk.sources.datasets import OPEN_STATUS, REQUESTS
from citydesk.sources.tables import InputTables
from citydesk.storage import materialize


def open_request_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the point-in-time count of open requests per topic, by load date.

    Returns a row for each day a topic's backlog changed. A version emits +1 for each topic in
    which it is open, and the next version offsets it with -1, so past days need no recomputation.
    """
    requests, topics = InputTables(spark, input_dir).with_topics(REQUESTS)
    open_topics = when(
        col(REQUESTS.status) == OPEN_STATUS, array_compact(topic_memberships(topics))
    )
    versions = materialize(
        requests.select(
            REQUESTS.record_id, "loaded_at", open_topics.alias("open_in")
        ).distinct()
    )
    transitions = pair_with_previous_row(
        versions,
        [REQUESTS.record_id],
        order=["loaded_at"],
        previous={"was_open_in": "open_in"},
    )

    def build_deltas(df: DataFrame, topics_col: str, delta: int) -> DataFrame:
        day = to_date("loaded_at").alias("day")
        return df.select(
            explode(topics_col).alias("topic"), day, lit(delta).alias("step")
        )

    return (
        union_all(
            [
                build_deltas(versions, "open_in", 1),
                build_deltas(transitions, "was_open_in", -1),
            ]
        )
        .groupBy("topic", "day")
        .agg(F.sum("step").alias("change"))
        .where(col("change") != 0)
        .withColumn(
            "n_open", F.sum("change").over(Window.partitionBy("topic").orderBy("day"))
        )
    )
