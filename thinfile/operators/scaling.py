"""Z-score and min-max scaling, fitted in a single pass over a table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop


class ColumnScale(NamedTuple):
    """Fitted scaling statistics for one column. A constant column scales to 0."""

    name: str
    mean: float
    deviation: float
    low: float
    high: float

    def z_score(self) -> Column:
        """Standardize the column using its mean and population standard deviation."""
        return (
            lit(0.0)
            if self.low == self.high
            else (col(self.name) - self.mean) / self.deviation
        )

    def min_max(self) -> Column:
        """Rescale the column so that its minimum is 0 and its maximum is 1."""
        return (
            lit(0.0)
            if self.low == self.high
            else (col(self.name) - self.low) / (self.high - self.low)
        )


def fit_scales(df: DataFrame, columns: Sequence[str]) -> list[ColumnScale]:
    """Compute scaling statistics per column. MLlib's scaler is avoided because it uses the sample standard deviation."""
    values = [col(name).cast("double") for name in columns]
    stats_row = df.agg(
        *(array(avg(x), stddev_pop(x), F.min(x), F.max(x)) for x in values)
    ).first()
    return [
        ColumnScale(name, *statistics) for name, statistics in zip(columns, stats_row)
    ]
