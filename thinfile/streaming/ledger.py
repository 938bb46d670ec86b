"""Streaming jobs that maintain monthly and daily ledger aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from thinfile.functions.money import paise_to_rupees
from thinfile.operators import ledger
from thinfile.schemas import LEDGER_SCHEMA, LEDGER_CATEGORIES
from thinfile.session import run_concurrently
from thinfile.sources.inbox import FILES_PER_BATCH, read_inbox_stream
from thinfile.sources.store import Store
from thinfile.streaming.runner import run_micro_batches


def monthly_panel_stream(
    spark: SparkSession,
    source: str,
    inbox: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``monthly_panel`` with totals per user, month and category, using the ``source`` taxonomy.

    Each batch's totals are added to the stored totals, which are kept in paise so that late rows sum exactly.
    """
    output_store = Store(spark, output, sole_writer=True)
    taxonomy_df = Store(spark, source).read("merchant_categories")
    keys = ["user_id", "month_no"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = ledger.monthly_panel_paise(ledger.categorize(batch_df, taxonomy_df))
        aggregations = {name: "sum" for name in totals_df.columns if name not in keys}
        output_store.upsert("monthly_panel", totals_df, keys, batch_id, aggregations)

    run_micro_batches(
        read_inbox_stream(spark, inbox, LEDGER_SCHEMA, files_per_batch),
        process_batch,
        output_store,
        "monthly_panel",
        every,
    )
    rupee_cols = (
        paise_to_rupees(f"{category}_paise").alias(category)
        for category in LEDGER_CATEGORIES
    )
    return output_store.read("monthly_panel").select(*keys, "n_rows", *rupee_cols)


def daily_cashflow_stream(
    spark: SparkSession,
    inbox: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``daily_cashflow`` with credits, debits and late row counts per user and transaction day.

    There are almost as many user-days as rows, too many for the state store, so each batch's totals are added to the
    stored totals instead. Rows without a parseable date are appended to ``undated_transactions``.
    """
    output_store = Store(spark, output, sole_writer=True)
    keys = ["user_id", "txn_day"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_day_df = ledger.with_day(batch_df)
        totals_df = ledger.daily_cashflow(with_day_df.where(col("txn_day").isNotNull()))
        aggregations = {name: "sum" for name in totals_df.columns if name not in keys}
        undated_df = with_day_df.where(col("txn_day").isNull()).select(
            *batch_df.columns
        )
        writes = (
            lambda: output_store.upsert(
                "daily_cashflow", totals_df, keys, batch_id, aggregations
            ),
            lambda: output_store.append("undated_transactions", undated_df, batch_id),
        )
        run_concurrently(spark, writes)

    run_micro_batches(
        read_inbox_stream(spark, inbox, LEDGER_SCHEMA, files_per_batch),
        process_batch,
        output_store,
        "daily_cashflow",
        every,
    )
    rupee_cols = (
        paise_to_rupees("credit_paise").alias("credits"),
        paise_to_rupees("debit_paise").alias("debits"),
    )
    return output_store.read("daily_cashflow").select(
        *keys, "n_rows", *rupee_cols, "late_rows"
    )
