"""Helpers for cleaning, aligning and unpivoting columns. None of them triggers a shuffle."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct
from pyspark.sql.types import NumericType

from thinfile.functions.numeric import named, finite_or_zero

# IDs, labels, and the scores and intermediate sums used to derive labels. Excluded from models to prevent leakage.
NON_FEATURE_COLUMNS = frozenset(
    {
        "user_id",
        "loan_default",
        "loan_repaid",
        "is_live_user",
        "split",
        "cluster",
        "behavior_score",
        "total_risk",
        "default_prob",
        "spending_risk_sum",
        "behavioral_risk_sum",
    }
)


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def feature_columns(df: DataFrame) -> list[str]:
    """Return the numeric columns that can be used as model features."""
    return numeric_columns(df, NON_FEATURE_COLUMNS)


def fill_non_finite(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace null, NaN and infinite values with 0 in ``columns``, or in all numeric columns by default."""
    return df.withColumns(
        {
            name: finite_or_zero(name)
            for name in (numeric_columns(df) if columns is None else columns)
        }
    )


def aligned_values(
    df: DataFrame, columns: Sequence[str], fill_value: float = 0.0
) -> dict[str, Column]:
    """Cast ``columns`` to double, using ``fill_value`` for null or non-finite values and 0 for absent columns."""
    existing_columns = set(df.columns)
    # With SQL strings, a hundred columns take a hundred Py4J calls instead of thousands.
    sql_template = (
        "if(abs(double(`{0}`)) < double('inf'), double(`{0}`), "
        + f"double('{fill_value!r}'))"
    )
    return {
        name: expr(
            sql_template.format(name.replace("`", "``"))
            if name in existing_columns
            else "0D"
        )
        for name in columns
    }


def align_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` unchanged, then ``columns`` in order, cleaned by ``aligned_values``. Drop all other columns."""
    return df.select(*keep, *named(aligned_values(df, columns)))


def stack_rows(key_col: str, rows: Mapping[object, Mapping[str, Column]]) -> Column:
    """Return a generator expression that unpivots each row into one per entry of ``rows``, keyed by ``key_col``."""
    return inline(
        array(
            *(
                struct(lit(key).alias(key_col), *named(values))
                for key, values in rows.items()
            )
        )
    )
