"""Filter records by watchlist and allowlist tables, which may be as large as the input itself."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, upper

from citydesk.operators.bloom import filter_by_allowlist
from citydesk.operators.rule_index import RuleIndex
from citydesk.operators.topics import any_of
from citydesk.sinks.editions import publish_table
from citydesk.sources.datasets import REQUESTS
from citydesk.sources.schemas import REQUEST_CLOSURES
from citydesk.sources.tables import InputTables
from citydesk.storage import job_folder

_ID = REQUESTS.record_id


def match_address_watchlist(
    spark: SparkSession, input_dir: str, watchlist: DataFrame | None = None
) -> DataFrame:
    """Tag every service request with each watchlist `pattern` that matches its full address.

    The watchlist defaults to the `address_watchlist` table and can be any size. Patterns use the
    SQL LIKE wildcards `%` and `_`. Matching is case-insensitive, so patterns are uppercased and
    deduplicated. Duplicate rows and later versions of a request are retained.
    """
    tables = InputTables(spark, input_dir)
    if watchlist is None:
        watchlist = tables.read("address_watchlist", ["pattern"])
    requests = tables.read(REQUESTS.name, (_ID, "loaded_at", "address"))
    patterns = watchlist.select(upper("pattern").alias("pattern")).dropna()
    index = RuleIndex(
        requests, patterns, {"pattern": upper("address")}, label="pattern"
    )
    return index.pairs().select("pattern", _ID, "loaded_at")


def export_topic_closures(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    topic: str = "graffiti",
) -> DataFrame:
    """Export the closure log entries for requests that currently belong to `topic`.

    Membership uses each request's latest version, so reclassified requests are excluded. Entries
    are exported as is, including duplicates and invalid timestamps. A rerun overwrites the export.
    """
    tables = InputTables(spark, input_dir)
    requests, topics = tables.with_topics(
        REQUESTS, tables.read(REQUESTS.name, (_ID, "loaded_at"))
    )
    matches_topic = any_of(
        [candidate.predicate for candidate in topics if candidate.name == topic]
    )
    membership = requests.groupBy(_ID).agg(
        max_by(matches_topic, "loaded_at").alias("belongs")
    )
    closures = tables.read("request_closures", REQUEST_CLOSURES, sparse=True)
    topic_closures = filter_by_allowlist(closures, membership.where("belongs"), [_ID])
    return publish_table(
        topic_closures, job_folder(spark, output_dir, "export_topic_closures")
    )
