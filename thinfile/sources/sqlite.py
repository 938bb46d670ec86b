"""A Spark data source for SQLite database files.

Executors open the files in place, read-only, so the files must be on a volume mounted on every executor. Each table
is partitioned by primary key range, so one large file is read with the same parallelism as many small ones.
Views have no key and are read as a single partition.
"""

import itertools
import json
import math
import sqlite3
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import arrow_udf, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, NumericType, StructField, StructType

from thinfile.errors import InvalidInputError, MissingInputError
from thinfile.schemas import DOUBLE, LEGACY_COLUMN_NAMES, LONG, OPTIONAL_COLUMNS, STRING
from thinfile.sources import filesystem as fs
from thinfile.sources.formats import conform_to_schema

ROWS_PER_RANGE = 200_000
ROWS_PER_BATCH = 20_000

# Databases with this prefix contain prepared features instead of raw data.
PREPARED_PREFIX = "ml_ready"

# SQLite limits the number of bind parameters per statement, so longer IN lists are not pushed down.
_MAX_IN_LIST_VALUES = 1_000

# Spark allows re-registering a data source, but fails if two threads perform the first registration concurrently.
_registration_lock = threading.Lock()

_COMPARISON_OPERATORS = {
    datasource.LessThan: "<",
    datasource.LessThanOrEqual: "<=",
    datasource.GreaterThan: ">",
    datasource.GreaterThanOrEqual: ">=",
}

# A SQL fragment and its bind parameters.
Clause = tuple[str, Sequence]


def list_raw_databases(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the ``.db`` files in ``folder`` that contain raw data."""
    if not fs.is_folder(spark, folder):
        raise MissingInputError(f"There is no folder {folder}")
    file_names = [
        name
        for name in fs.glob(spark, folder, "*.db")
        if not name.startswith(PREPARED_PREFIX)
    ]
    if not file_names:
        raise MissingInputError(f"There are no raw .db files in {folder}")
    return [fs.join(folder, name) for name in file_names]


def _read_only_uri(path: str) -> str:
    parts = urlsplit(path)
    if parts.scheme not in ("", "file"):
        raise InvalidInputError(
            f"SQLite files must be on a volume mounted on every executor, not at {path}"
        )
    return Path(parts.path if parts.scheme else path).absolute().as_uri() + "?mode=ro"


def _connect(uri: str):
    return closing(sqlite3.connect(uri, uri=True))


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def _placeholders(values: Sequence) -> str:
    return f"({', '.join('?' * len(values))})"


def _get_declared_types(conn: sqlite3.Connection, table: str) -> dict[str, str]:
    return dict(
        conn.execute("SELECT name, upper(type) FROM pragma_table_info(?)", (table,))
    )


def _to_spark_type(declared_type: str) -> DataType:
    if "INT" in declared_type:
        return LONG
    return (
        DOUBLE
        if declared_type.startswith(("REAL", "FLOA", "DOUB", "NUM", "DEC"))
        else STRING
    )


def _infer_schema(uri: str, table: str) -> StructType:
    with _connect(uri) as conn:
        declared_types = _get_declared_types(conn, table)
    return StructType(
        [
            StructField(name, _to_spark_type(sql_type))
            for name, sql_type in declared_types.items()
        ]
    )


def _resolve_source_columns(
    conn: sqlite3.Connection, table: str, column_names: Sequence[str]
) -> dict[str, tuple[str, str]]:
    """Map each column name to its SQL expression and declared type in this database."""
    declared_types = _get_declared_types(conn, table)
    if not declared_types:
        raise LookupError(f"there is no table {table}")
    source_names = {
        name: name if name in declared_types else LEGACY_COLUMN_NAMES.get(name)
        for name in column_names
    }
    if missing := [
        name
        for name in column_names
        if source_names[name] not in declared_types and name not in OPTIONAL_COLUMNS
    ]:
        raise LookupError(f"the table {table} lacks the columns {', '.join(missing)}")
    return {
        name: (
            (_quote_identifier(source), declared_types[source])
            if source in declared_types
            else ("NULL", "")
        )
        for name, source in source_names.items()
    }


def _get_storage_key(conn: sqlite3.Connection, table: str) -> str | None:
    """Return the clustering key: the rowid, the primary key of a WITHOUT ROWID table, or None for a view."""
    table_type, without_rowid = conn.execute(
        "SELECT type, wr FROM pragma_table_list(?)", (table,)
    ).fetchone()
    if not without_rowid:
        return None if table_type == "view" else "_rowid_"
    key_columns = conn.execute(
        "SELECT name FROM pragma_table_info(?) WHERE pk ORDER BY pk", (table,)
    )
    return ", ".join(_quote_identifier(name) for [name] in key_columns)


def _compute_split_points(
    uri: str, table: str, column_names: Sequence[str], rows_per_range: int
) -> str:
    """Return the keys that split a table into ranges of ``rows_per_range`` rows, as JSON.

    Keys can be sparse, text or composite, so split points are found with OFFSET queries rather than arithmetic.
    """
    with _connect(uri) as conn:
        _resolve_source_columns(conn, table, column_names)
        split_points = []
        if key := _get_storage_key(conn, table):
            select_sql = f"SELECT {key} FROM {_quote_identifier(table)}"
            offset_sql = f"ORDER BY {key} LIMIT 1 OFFSET ?"
            split_point = conn.execute(
                f"{select_sql} {offset_sql}", (rows_per_range,)
            ).fetchone()
            while split_point:
                split_points.append(split_point)
                next_split_sql = f"{select_sql} WHERE ({key}) > {_placeholders(split_point)} {offset_sql}"
                split_point = conn.execute(
                    next_split_sql, (*split_point, rows_per_range - 1)
                ).fetchone()
    return json.dumps(split_points, default=lambda blob: {"hex": blob.hex()})


def _filter_to_sql(
    spark_filter: datasource.Filter,
    columns: Mapping[str, tuple[str, str]],
    schema: StructType,
) -> Clause | None:
    """Translate a Spark filter to a SQL predicate matching a superset of its rows, or return None if unsupported.

    SQLite orders text by the database encoding and compares large integers with more precision than a double, so those
    comparisons are not pushed down. A column may contain values of another type, which can only be filtered after
    they are cast.
    """
    if isinstance(spark_filter, datasource.Not):
        return None
    name = spark_filter.attribute[0]
    column, declared_type = columns[name]
    if isinstance(spark_filter, datasource.IsNull | datasource.IsNotNull):
        return (
            f"{column} IS {'NULL' if isinstance(spark_filter, datasource.IsNull) else 'NOT NULL'}",
            (),
        )
    is_text = schema[name].dataType == STRING
    values = (
        spark_filter.value
        if isinstance(spark_filter, datasource.In)
        else [spark_filter.value]
    )
    precision_limit = {"integer": math.inf, "long": math.inf, "double": 2**53}.get(
        schema[name].dataType.typeName(), 0
    )
    if (
        None in values
        or len(values) > _MAX_IN_LIST_VALUES
        or not (is_text or all(abs(value) < precision_limit for value in values))
    ):
        return None
    if isinstance(
        spark_filter, datasource.EqualTo | datasource.EqualNullSafe | datasource.In
    ):
        comparison = f"IN {_placeholders(values)}"
    elif type(spark_filter) in _COMPARISON_OPERATORS and not is_text:
        comparison = f"{_COMPARISON_OPERATORS[type(spark_filter)]} ?"
    else:
        return None
    if (
        (declared_type == "TEXT")
        if is_text
        else (_to_spark_type(declared_type) != STRING)
    ):
        return f"{column} {comparison}", values
    comparable_types = "('text')" if is_text else "('integer', 'real')"
    return (
        f"(typeof({column}) NOT IN {comparable_types} OR +{column} {comparison})",
        values,
    )


@dataclass
class KeyRange(datasource.InputPartition):
    """A partition of one file, from key ``start`` (inclusive) to ``end`` (exclusive). None means unbounded."""

    uri: str
    start: Sequence | None = None
    end: Sequence | None = None


class KeyRangeReader(datasource.DataSourceReader):
    """Reads each key range as a separate partition."""

    def __init__(self, table: str, schema: StructType, cuts: Mapping[str, str]):
        self.table = table
        self.schema = schema
        self.cuts = cuts
        self.filters = []

    def partitions(self) -> list[KeyRange]:
        """Return non-overlapping key ranges that cover all rows."""
        ranges = []
        for uri, split_points_json in self.cuts.items():
            split_points = json.loads(
                split_points_json, object_hook=lambda blob: bytes.fromhex(blob["hex"])
            )
            ranges += [
                KeyRange(uri, *bounds)
                for bounds in itertools.pairwise([None, *split_points, None])
            ]
        return ranges

    def query(self, conn: sqlite3.Connection, partition: KeyRange) -> Clause:
        """Build the SELECT statement and bind parameters for one partition."""
        columns = _resolve_source_columns(conn, self.table, self.schema.names)
        key = _get_storage_key(conn, self.table)
        bounds = {">=": partition.start, "<": partition.end}
        clauses = [
            (f"({key}) {op} {_placeholders(bound)}", bound)
            for op, bound in bounds.items()
            if bound
        ]
        clauses += filter(
            None,
            (
                _filter_to_sql(spark_filter, columns, self.schema)
                for spark_filter in self.filters
            ),
        )
        select_sql = f"SELECT {', '.join(source for source, _ in columns.values())} FROM {_quote_identifier(self.table)}"
        where_sql = " AND ".join(sql for sql, _ in clauses) or "1"
        return f"{select_sql} WHERE {where_sql}", [
            value for _, values in clauses for value in values
        ]

    def read(self, partition: KeyRange) -> Iterator[pa.RecordBatch]:
        """Yield the rows of one partition as Arrow record batches."""
        arrow_schema = to_arrow_schema(self.schema)
        with _connect(partition.uri) as conn:
            cursor = conn.execute(*self.query(conn, partition))
            while rows := cursor.fetchmany(ROWS_PER_BATCH):
                # A safe cast raises on a value that does not fit the column type instead of silently altering it.
                columns = [
                    pa.array(values).cast(field.type)
                    for values, field in zip(zip(*rows), arrow_schema)
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)


class FilterPushdownReader(KeyRangeReader):
    """A key range reader that pushes filters down to SQLite, where they can use indexes."""

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        """Record the filters and return them all for Spark to reapply, since SQLite may return extra rows."""
        self.filters = list(filters)
        return filters


class SqliteSource(datasource.DataSource):
    """The ``sqlite`` data source, used as ``spark.read.format("sqlite").option("table", name).load(file)``.

    The ``rowsPerRange`` option sets the partition size. ``pushFilters`` enables filter pushdown; use it only for a
    DataFrame that is scanned once, because Spark 4.1 applies the last pushed filters to all scans of that DataFrame.
    """

    @classmethod
    def name(cls) -> str:
        """Return the format name."""
        return "sqlite"

    def schema(self) -> StructType:
        """Infer the schema from the table's declared column types."""
        return _infer_schema(
            _read_only_uri(self.options["path"]), self.options["table"]
        )

    def reader(self, schema: StructType) -> KeyRangeReader:
        """Create a reader from the split points in the ``cuts`` option, or compute them for ``path`` if it is unset."""
        table = self.options["table"]
        split_points = json.loads(self.options.get("cuts", "{}"))
        if not split_points:
            uri = _read_only_uri(self.options["path"])
            rows_per_range = int(self.options.get("rowsPerRange", ROWS_PER_RANGE))
            split_points = {
                uri: _compute_split_points(uri, table, schema.names, rows_per_range)
            }
        return (
            FilterPushdownReader
            if self.options.get("pushFilters") == "true"
            else KeyRangeReader
        )(table, schema, split_points)


def _compute_split_points_in_parallel(
    spark: SparkSession,
    uris: list[str],
    table: str,
    column_names: Sequence[str],
    rows_per_range: int,
) -> str:
    """Compute the value of the ``cuts`` option. This scans every file, so it runs on the executors."""

    @arrow_udf("cuts string, problem string")
    def split_points_udf(file_uris: pa.Array) -> pa.Array:
        results = []
        for uri in file_uris.to_pylist():
            try:
                results.append(
                    (
                        _compute_split_points(uri, table, column_names, rows_per_range),
                        None,
                    )
                )
            except (LookupError, sqlite3.Error) as error:
                results.append((None, f"{urlsplit(uri).path}: {error}"))
        return pa.array(
            results, pa.struct([("cuts", pa.string()), ("problem", pa.string())])
        )

    rows = (
        spark.createDataFrame(pa.table({"uri": uris}))
        .select("uri", split_points_udf("uri").alias("found"))
        .collect()
    )
    if errors := [row.found.problem for row in rows if row.found.problem]:
        raise MissingInputError(f"Cannot read {min(errors)}")
    return json.dumps({row.uri: row.found.cuts for row in rows})


def read_sqlite(
    spark: SparkSession,
    files: Sequence[str],
    table: str | None,
    schema: StructType | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
    where: Column | str | None = None,
) -> DataFrame:
    """Read ``table`` from all ``files``. If no schema is given, it is inferred from the first file.

    ``where`` can be any Spark condition. Comparisons between a column and literals are pushed down to SQLite, so
    non-matching rows are never fetched. Passing it enables Spark's filter pushdown for Python data sources.
    """
    if table is None:
        raise InvalidInputError(f"Name the table to read from {files[0]}")
    uris = [_read_only_uri(str(path)) for path in files]
    schema = schema or _infer_schema(uris[0], table)
    split_points = _compute_split_points_in_parallel(
        spark, uris, table, schema.names, rows_per_range
    )

    # SQLite stores only numbers and text; Spark parses timestamps after the read.
    storage_schema = StructType(
        [
            f if isinstance(f.dataType, NumericType) else StructField(f.name, STRING)
            for f in schema
        ]
    )
    with _registration_lock:
        spark.dataSource.register(SqliteSource)
    reader = spark.read.format(SqliteSource.name()).options(
        table=table, cuts=split_points, pushFilters=where is not None
    )
    df = conform_to_schema(reader.load(schema=storage_schema), schema, table)
    if where is None:
        return df
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    # A nondeterministic filter blocks pushdown of later filters, so every scan of the result pushes the same ones.
    return df.where(where).where(spark_partition_id() >= 0)
