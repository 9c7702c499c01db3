"""Split historical data into batches by arrival time, to backfill an incremental job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, percentile_approx

from citydesk.functions.dates import local_time

BACKFILL_BATCHES = 3


def split_by_arrival_time(
    history: DataFrame, arrival_column: str, n_batches: int
) -> list[Column]:
    """Return predicates that split the rows into batches of roughly equal size, earliest first.

    Each row matches exactly one predicate. Rows with the same arrival time share a batch, and rows
    with a null arrival time go in the first.
    """
    probabilities = [i / n_batches for i in range(1, n_batches + 1)]
    quantiles = (
        history.agg(percentile_approx(arrival_column, probabilities, 100)).first()[0]
        or []
    )
    arrival_time = col(arrival_column)
    predicates, after_previous = [], lit(True)
    for cutoff in map(local_time, sorted(set(quantiles))[:-1]):
        predicates.append(
            after_previous & (isnull(arrival_time) | (arrival_time <= cutoff))
        )
        after_previous = arrival_time > cutoff
    return [*predicates, after_previous]
