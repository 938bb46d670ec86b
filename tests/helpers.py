"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thinfile.schemas import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from dictionaries using ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write each input table to its own Parquet file and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def evaluate(
    spark: SparkSession, expression: Column, schema: str, inputs: Iterable
) -> list:
    """Evaluate the expression for each input. Inputs must be tuples if the schema has multiple columns."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    struct_type = StructType.fromDDL(schema)
    df = make_df(
        spark, struct_type, (dict(zip(struct_type.names, row)) for row in rows)
    )
    return [row[0] for row in df.select(expression).collect()]


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dictionary indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def connect_duckdb(data_dir: str):
    """Return a DuckDB connection with a view for each input table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return conn


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance of 1e-9."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        differences = [
            (i, *pair)
            for i, pair in enumerate(zip(row, expected_row, strict=True))
            if not _values_match(*pair)
        ]
        assert (
            not differences
        ), f"(column, found, expected) in the row of {row[:2]}: {differences}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as ``sql`` run in DuckDB on the tables in ``data_dir``."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == list(expected.columns)
    assert_same_rows(df.collect(), expected.fetchall())


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute AUC by comparing the scores of every pair of defaulted and repaid loans."""
    positives = [score for label, score in zip(labels, scores) if label == 1]
    negatives = [score for label, score in zip(labels, scores) if label == 0]
    return (
        sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        / len(positives)
        / len(negatives)
    )


def rank_based_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute AUC from the mean rank of defaulted loans, for inputs too large for pairwise comparison."""
    is_default = labels == 1
    return (scores.rank()[is_default].mean() - (is_default.sum() + 1) / 2) / (
        ~is_default
    ).sum()


def get_executed_plan_nodes(df: DataFrame) -> list[tuple[str, dict[str, int]]]:
    """Return the description and metrics of each node in the final physical plan. Collect ``df`` first."""
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    as_java = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            nodes.append(
                (
                    node.simpleString(100),
                    {
                        name: metric.value()
                        for name, metric in as_java(node.metrics()).items()
                    },
                )
            )
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return nodes
