"""Streaming job that scores application requests."""

from pyspark.sql import DataFrame, SparkSession

from thinfile.models.model import load_model
from thinfile.operators.applications import IDENTITY, identified, rejected
from thinfile.plans.applications import (
    DECISION_TABLE,
    FORM_CHANNEL,
    REJECTED_TABLE,
    format_responses,
    score_requests,
)
from thinfile.sources.inbox import FILES_PER_BATCH, read_inbox_stream
from thinfile.sources.requests import REQUEST_LINES, salvage
from thinfile.sources.store import Store
from thinfile.streaming.runner import run_stateful_micro_batches
from thinfile.streaming.state import deduplicate_stream


def score_applications_stream(
    spark: SparkSession,
    inbox: str,
    model: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Score each form request in incoming JSON Lines files exactly once, using the model bundle or trees at ``model``.

    Appends to ``decisions`` and ``rejected_applications``. Requests may be redelivered at any time. They are
    deduplicated by id in Spark's state store, without reading earlier decisions.
    """
    output_store = Store(spark, output, sole_writer=True)
    risk_model = load_model(spark, model)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decisions_df = output_store.append(
            DECISION_TABLE, score_requests(batch_df, risk_model), batch_id
        )
        output_store.append(REJECTED_TABLE, rejected(decisions_df), batch_id)

    requests_df = identified(
        salvage(
            read_inbox_stream(spark, inbox, REQUEST_LINES, files_per_batch, "json")
        ),
        FORM_CHANNEL,
    )
    run_stateful_micro_batches(
        deduplicate_stream(requests_df, IDENTITY),
        process_batch,
        output_store,
        "score_applications",
        every,
    )
    return format_responses(output_store.read(DECISION_TABLE))
