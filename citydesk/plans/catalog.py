"""Catalog of all published data products."""

import logging
from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from citydesk.operators.frames import create_literal_table
from citydesk.plans.nightly import CITY_JOBS, HOUSING_JOBS, nightly_refresh
from citydesk.settings import RUN_DATE
from citydesk.sinks.bundles import Bundle, publish, read_manifests
from citydesk.sources.schemas import TEXT, BIGINT
from citydesk.storage import job_folder, new_scratch_folder

_log = logging.getLogger(__name__)

INVENTORY = "inventory"

_ENTRY_SCHEMA = {
    "kind": TEXT,
    "dataset": TEXT,
    "topic": TEXT,
    "n_values": BIGINT,
    "first_date": "date",
    "last_date": "date",
    "caption": TEXT,
    "note": TEXT,
}


def _read_manifest_entries(spark: SparkSession, output_dir: str) -> list[dict]:
    """Read the manifests of all product jobs and return one entry per product."""
    jobs = (*CITY_JOBS, *(chart_job for _, chart_job in HOUSING_JOBS))
    return [
        {**manifest, "topic": topic}
        for job in jobs
        for topic, manifest in read_manifests(
            spark, f"{output_dir}/{job.__name__}"
        ).items()
    ]


def publish_product_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish all charts and maps, followed by an inventory of the output directory.

    The inventory is a separate bundle: a CSV with one row per product, and a manifest with product
    counts in total, by dataset and by kind. Failed jobs add no new entries.
    """
    output_dir = output_dir or new_scratch_folder(spark)
    nightly_refresh(spark, input_dir, output_dir, run_date)
    entries = _read_manifest_entries(spark, output_dir)
    inventory = create_literal_table(
        spark,
        [tuple(map(entry.get, _ENTRY_SCHEMA)) for entry in entries],
        _ENTRY_SCHEMA,
    )
    totals = {
        f"by_{key}": Counter(entry[key] for entry in entries)
        for key in ("dataset", "kind")
    }
    _log.info("%d products are published: %s", len(entries), totals)
    if entries:
        publish(
            inventory.selectExpr("*", f"'{INVENTORY}' AS product"),
            [Bundle(INVENTORY, tuple(_ENTRY_SCHEMA), len(entries), totals)],
            ["kind", "dataset", "topic"],
            job_folder(spark, output_dir, "publish_product_catalog"),
        )
    return inventory
