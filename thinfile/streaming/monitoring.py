"""Streaming job that monitors risk drift on open loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from thinfile.models.model import load_model
from thinfile.operators import behavior, drift, ledger
from thinfile.operators.joins import broadcast_or_salted_join, filter_by_keys
from thinfile.operators.running_totals import HISTORY_MONTHS, RunningTotalsLayout
from thinfile.schemas import LEDGER_SCHEMA
from thinfile.session import checkpoint
from thinfile.sources.inbox import FILES_PER_BATCH, read_inbox_stream
from thinfile.sources.store import Store
from thinfile.streaming import state
from thinfile.streaming.runner import get_checkpoint_path, run_stateful_micro_batches

STREAM_NAME = "monitor_borrowers"
SCORE_TABLE = "loan_scores"
CROSSING_TABLE = "last_crossings"


def _write_scores_and_alerts(
    output_store: Store, rescored_df: DataFrame, batch_id: int
) -> None:
    """Record threshold crossings in either direction, append alerts for upward crossings, and upsert the new scores.

    Only previous crossings are read, and they are far fewer than previous scores. Alerts are derived from the stored
    crossings, so a batch replayed after a failure between any two writes produces the same alerts.
    """
    crossings_df = rescored_df.where("alert")
    if output_store.holds(CROSSING_TABLE):
        previous_df = output_store.read_part(
            CROSSING_TABLE, lambda df: filter_by_keys(df, rescored_df, "loan_id")
        )
        joined_df = rescored_df.join(
            previous_df.select("loan_id", col("alert").alias("was_above")),
            "loan_id",
            "left",
        )
        crossings_df = joined_df.where(
            col("alert") != col("was_above").eqNullSafe(True)
        ).drop("was_above")
    alerts_df = (
        output_store.upsert(CROSSING_TABLE, crossings_df, ["loan_id"], batch_id)
        .where("alert")
        .drop("alert")
    )
    output_store.append(
        "alerts", alerts_df.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
    )
    output_store.upsert(SCORE_TABLE, rescored_df, ["loan_id"], batch_id)


def monitor_borrowers_stream(
    spark: SparkSession,
    source: str,
    inbox: str,
    output: str,
    model: str | None = None,
    threshold: float = drift.DRIFT_THRESHOLD,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    history_months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Aggregate incoming transactions into borrower features, upsert ``loan_scores``, and append to ``alerts``.

    Each borrower's running totals are one row in Spark's state store. A batch looks up and rescores only the borrowers
    it contains. All borrowers are rescored when a new month appears and once after each start, which is also when
    profiles, loans and the model are read from ``source``. A loan alerts when its drift crosses the threshold, and not
    again while it stays above. No alerts are raised before the first transaction arrives.

    A borrower's history may span at most ``history_months``, which is fixed per ``output``; exceeding it fails the job.
    """
    source_store = Store(spark, source)
    output_store = Store(spark, output, sole_writer=True)
    totals_layout = RunningTotalsLayout(history_months)
    risk_model = load_model(spark, model or source_store.locate("model_trees"))
    all_loans_df = checkpoint(drift.filter_open_loans(source_store.read("loan_book")))
    all_borrowers_df = checkpoint(
        drift.monitored_profiles(source_store.read("credit_data"), all_loans_df)
    )
    seen_months = set()

    def process_batch(totals_df: DataFrame, batch_id: int) -> None:
        if output_store.holds(SCORE_TABLE, batch_id):
            return
        if seen_months and totals_layout.calendar(totals_df) <= seen_months:
            borrowers_df = checkpoint(
                filter_by_keys(all_borrowers_df, totals_df, "user_id")
            )
            loans_df = broadcast_or_salted_join(
                all_loans_df, borrowers_df.select("user_id"), "user_id", "left_semi"
            )
        else:
            borrowers_df = all_borrowers_df
            loans_df = all_loans_df
            totals_df = checkpoint(
                state.all_groups(
                    totals_df,
                    "user_id",
                    get_checkpoint_path(output_store, STREAM_NAME),
                    batch_id,
                )
            )
            seen_months.update(totals_layout.calendar(totals_df))
        scored_df = risk_model.score(
            behavior.build_behavior_table(
                borrowers_df, totals_layout.features(totals_df, len(seen_months))
            )
        )
        rescored_df = drift.loan_drift(loans_df, scored_df, threshold).withColumn(
            "alert", col("alert") & bool(seen_months)
        )
        _write_scores_and_alerts(output_store, checkpoint(rescored_df), batch_id)

    transactions_df = ledger.categorize(
        read_inbox_stream(spark, inbox, LEDGER_SCHEMA, files_per_batch),
        source_store.read("merchant_categories"),
    )
    run_stateful_micro_batches(
        totals_layout.per_user(transactions_df),
        process_batch,
        output_store,
        STREAM_NAME,
        every,
    )
    return (
        output_store.read(SCORE_TABLE)
        .join(all_loans_df, "loan_id", "left_semi")
        .drop("origination_prob")
    )
