"""Write valid and rejected rows to separate partitions in a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from citydesk.storage import save_table

QUARANTINED = "quarantined"


def save_with_quarantine(
    df: DataFrame, path: str, valid_partition: str
) -> tuple[DataFrame, DataFrame]:
    """Write rows with a `reason` to `shelf=quarantined` and the rest to `shelf=<valid_partition>`.

    Returns the valid and the quarantined rows as they were written.
    """
    partition_value = when(isnull("reason"), valid_partition).otherwise(QUARANTINED)
    saved_df = save_table(df.withColumn("shelf", partition_value), path, "shelf")
    return (
        saved_df.where(col("shelf") == valid_partition).drop("shelf", "reason"),
        saved_df.where(col("shelf") == QUARANTINED).drop("shelf"),
    )
