"""Streaming job that derives labels from analyst verdicts."""

from pyspark.sql import DataFrame, SparkSession

from thinfile.operators.feedback import get_latest_verdicts, unusable_feedback
from thinfile.schemas import FEEDBACK_SCHEMA
from thinfile.session import run_concurrently
from thinfile.sources.inbox import FILES_PER_BATCH, read_inbox_stream
from thinfile.sources.store import Store
from thinfile.streaming.runner import run_stateful_micro_batches
from thinfile.streaming.state import deduplicate_stream


def feedback_labels_stream(
    spark: SparkSession,
    inbox: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``feedback_labels`` with each borrower's valid verdict count and latest label.

    Verdicts are deduplicated and appended to ``received_feedback``, and also to ``unusable_feedback`` if they yield no
    label. A late or redelivered verdict never overwrites a newer one.
    """
    output_store = Store(spark, output, sole_writer=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        verdicts_df = output_store.append("received_feedback", batch_df, batch_id)
        aggregations = {"verdicts": "sum", "latest": "max"}
        writes = (
            lambda: output_store.upsert(
                "feedback_labels",
                get_latest_verdicts(verdicts_df),
                ["user_id"],
                batch_id,
                aggregations,
            ),
            lambda: output_store.append(
                "unusable_feedback", unusable_feedback(verdicts_df), batch_id
            ),
        )
        run_concurrently(spark, writes)

    feedback_df = read_inbox_stream(spark, inbox, FEEDBACK_SCHEMA, files_per_batch)
    run_stateful_micro_batches(
        deduplicate_stream(feedback_df, ["feedback_id"]),
        process_batch,
        output_store,
        "feedback_labels",
        every,
    )
    return output_store.read("feedback_labels").select(
        "user_id", "verdicts", "latest.feedback_id", "latest.loan_default"
    )
