"""Jobs that ingest raw data and publish versioned datasets."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from thinfile.errors import MissingInputError
from thinfile.operators.ledger import with_day
from thinfile.operators.summaries import compute_control_totals
from thinfile.schemas import LEGACY_COLUMN_NAMES, LEGACY_LEDGER_SCHEMA, TABLE_SCHEMAS
from thinfile.session import run_concurrently
from thinfile.sources import filesystem as fs
from thinfile.sources.formats import read_csv
from thinfile.sources.sqlite import list_raw_databases, read_sqlite
from thinfile.sources.store import Store

# The raw tables that make up a dataset, each mapped to the column summed as its control total after import.
RAW_TABLE_CONTROL_COLUMNS = {
    "credit_data": "monthly_income_rs",
    "upi_transactions": "amount",
    "digital_footprint": "avg_daily_screen_time_mins",
}

VERSION_MANIFEST = "version.json"


def import_raw_databases(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Import profiles, ledger and app usage from all raw SQLite files in ``folder``, overwriting them in ``output``.

    Nothing is written unless every file has all three tables. Returns control totals for the written tables.
    """
    output_store = Store(spark, output)
    db_paths = list_raw_databases(spark, folder)
    raw_dfs = run_concurrently(
        spark,
        [
            partial(read_sqlite, spark, db_paths, name, TABLE_SCHEMAS[name])
            for name in RAW_TABLE_CONTROL_COLUMNS
        ],
    )
    written_dfs = run_concurrently(
        spark,
        [
            partial(output_store.replace, name, df)
            for name, df in zip(RAW_TABLE_CONTROL_COLUMNS, raw_dfs)
        ],
    )
    return compute_control_totals(
        dict(zip(RAW_TABLE_CONTROL_COLUMNS, written_dfs)), RAW_TABLE_CONTROL_COLUMNS
    )


def import_database_rows(
    spark: SparkSession, folder: str, table: str, where: str, output: str | None = None
) -> DataFrame:
    """Import the rows of one table that match a Spark SQL predicate from all raw SQLite files in ``folder``.

    Supported parts of ``where`` are pushed down to SQLite, so a backfill of specific months or users fetches only
    those rows. Overwrites ``table`` in ``output``.
    """
    df = read_sqlite(
        spark,
        list_raw_databases(spark, folder),
        table,
        TABLE_SCHEMAS.get(table),
        where=where,
    )
    return Store(spark, output).replace(table, df)


def import_ledger_csv(
    spark: SparkSession,
    files: str,
    output: str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Load a legacy CSV ledger with string dates into ``ledger_history`` in ``output``, partitioned by month.

    Overwrites any previous import. Rows without a parseable date go to the null month partition and are counted in
    the ``undated_rows`` report. Large files are split across tasks unless a field contains a line break. If you know
    whether any field does, set ``multiline`` to skip the detection scan.
    """
    output_store = Store(spark, output)
    legacy_df = read_csv(spark, files, LEGACY_LEDGER_SCHEMA, multiline)
    dated_df = with_day(
        legacy_df.withColumnsRenamed(
            {legacy_name: name for name, legacy_name in LEGACY_COLUMN_NAMES.items()}
        )
    )
    ledger_df = dated_df.select(
        "user_id", "txn_day", "month_index", "description", "amount", "txn_type"
    )
    # Rebalance to write a few large files per month and to split skewed months across tasks.
    written_df = output_store.replace(
        "ledger_history",
        ledger_df.hint("rebalance", "month_index"),
        partition_by=["month_index"],
    )
    output_store.report(
        "undated_rows",
        written_df.where(col("month_index").isNull()).agg(count("*").alias("n_rows")),
    )
    return written_df


def publish_dataset(
    spark: SparkSession,
    source: str,
    output: str,
    months: int | None = None,
    base_name: str = "raw_credit",
) -> str:
    """Publish profiles, app usage and the ledger as a new dataset version and return its path.

    If ``months`` is set, the ledger is included only up to that month. The version is written to the first unused
    numbered folder for ``base_name``, so earlier versions are never overwritten.
    """
    source_store = Store(spark, source)
    tables = {name: source_store.read(name) for name in RAW_TABLE_CONTROL_COLUMNS}
    if months is not None:
        tables["upi_transactions"] = tables["upi_transactions"].where(
            col("month_no") <= months
        )
    version_store = Store(spark, output).numbered(base_name)
    version_store.publish(tables)
    fs.write_json(
        spark,
        version_store.path(VERSION_MANIFEST),
        {"tables": list(tables), "months": months},
    )
    return version_store.location


def list_published_versions(
    spark: SparkSession, location: str, base_name: str = "raw_credit"
) -> DataFrame:
    """Return the row count and distinct user count of every table in each fully published version."""
    count_dfs = []
    for version_store in Store(spark, location).all_numbered(
        base_name, VERSION_MANIFEST
    ):
        for name in RAW_TABLE_CONTROL_COLUMNS:
            count_dfs.append(
                version_store.read(name).agg(
                    lit(fs.base_name(version_store.location)).alias("version_name"),
                    lit(name).alias("table_name"),
                    count("*").alias("row_count"),
                    count_distinct("user_id").alias("users"),
                )
            )
    if not count_dfs:
        raise MissingInputError(
            f"No version of {base_name} has been published in {location}"
        )
    return reduce(DataFrame.union, count_dfs)
