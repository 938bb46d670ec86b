"""Feature encoding: define a model's feature schema and align any DataFrame to it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, concat, create_map, lit, posexplode

from thinfile.functions.numeric import named
from thinfile.operators.reshape import aligned_values, stack_rows
from thinfile.schemas import BEHAVIOR_FEATURES, PROFILE_COLUMNS
from thinfile.session import collect_bounded

MAX_LEVELS = 10_000

# Marks missing values for models that must distinguish them from 0. It is lower than any real feature value.
MISSING_SENTINEL = -1e300


@dataclass(frozen=True)
class Encoding:
    """A feature schema: numeric columns in training order, then one-hot indicators for the categorical columns.

    The first level of each categorical column is dropped. Levels are fixed at training time, so a row's encoding does
    not depend on its batch. Null, NaN and infinite values are replaced with ``missing``.
    """

    numeric: Sequence[str]
    levels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    missing: float = 0.0

    @property
    def indicators(self) -> list[tuple[str, str]]:
        """The (column, level) pair of each one-hot indicator."""
        return [
            (name, level)
            for name, levels in self.levels.items()
            for level in levels[1:]
        ]

    @property
    def columns(self) -> list[str]:
        """The names of all model features, in training order."""
        return [*self.numeric, *(f"{name}_{level}" for name, level in self.indicators)]

    def without(self, *names: str) -> "Encoding":
        """Return a copy of this encoding without the given numeric or categorical columns."""
        levels = {
            name: levels for name, levels in self.levels.items() if name not in names
        }
        return Encoding(
            tuple(name for name in self.numeric if name not in names),
            levels,
            self.missing,
        )

    def values(self, df: DataFrame) -> list[Column]:
        """Return the features as finite double columns. Absent columns and unseen levels are encoded as 0."""
        input_cols = set(df.columns)
        indicators = [
            (
                col(name).eqNullSafe(level).cast("double")
                if name in input_cols
                else lit(0.0)
            )
            for name, level in self.indicators
        ]
        return [*aligned_values(df, self.numeric, self.missing).values(), *indicators]

    def matrix(
        self, df: DataFrame, passthrough_cols: Sequence[str] = ("user_id",)
    ) -> DataFrame:
        """Select ``passthrough_cols`` followed by one column per feature."""
        return df.select(
            *passthrough_cols, *named(dict(zip(self.columns, self.values(df))))
        )

    def indicator_rows(self, df: DataFrame, key: str) -> DataFrame:
        """Return one row per input row and indicator, with the indicator's name, 1-based index and 0/1 value."""
        source_cols, levels = (
            lit([pair[i] for pair in self.indicators]).cast("array<string>")
            for i in (0, 1)
        )
        values_by_col = create_map(
            *(expr for name in self.levels for expr in (lit(name), col(name)))
        )
        pairs = posexplode(
            arrays_zip(source_cols.alias("source"), levels.alias("level"))
        ).alias("index", "pair")
        source_col = col("pair.source")
        level = col("pair.level")
        return df.select(key, values_by_col.alias("texts"), pairs).select(
            key,
            concat(source_col, lit("_"), level).alias("indicator"),
            (col("index") + 1).alias("indicator_no"),
            col("texts")[source_col].eqNullSafe(level).cast("int").alias("is_set"),
        )


# Categorical levels used to train and serve the behaviour models.
BEHAVIOR_LEVELS = {
    "gender": ("Female", "Male"),
    "income_stability_type": ("Highly Variable", "Stable", "Variable"),
}

BEHAVIOR_ENCODING = Encoding(
    numeric=(
        *(name for name in PROFILE_COLUMNS[1:] if name not in BEHAVIOR_LEVELS),
        *BEHAVIOR_FEATURES,
    ),
    levels=BEHAVIOR_LEVELS,
)


def distinct_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``column_name`` and distinct non-null ``level``."""
    stacked_df = df.select(
        stack_rows("column_name", {name: {"level": col(name)} for name in columns})
    )
    return stacked_df.where(col("level").isNotNull()).distinct()


def collect_levels(
    levels_df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Collect the output of ``distinct_levels`` into per-column lists for an ``Encoding``, in code-point order."""
    rows = collect_bounded(
        levels_df, MAX_LEVELS, "category levels; free text cannot be one-hot encoded"
    )
    return {
        name: sorted(row.level for row in rows if row.column_name == name)
        for name in columns
    }
