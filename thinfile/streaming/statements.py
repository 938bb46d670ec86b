"""Streaming job that scores uploaded bank statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from thinfile.functions.decisions import classify_risk
from thinfile.models.model import load_model
from thinfile.operators.joins import filter_by_keys
from thinfile.plans.statements import (
    score_statements,
    open_pii_store,
    append_new_pii,
    filter_unscored,
)
from thinfile.schemas import STATEMENT_SCHEMA
from thinfile.session import run_concurrently
from thinfile.sources.inbox import FILES_PER_BATCH, read_inbox_stream
from thinfile.sources.store import Store
from thinfile.streaming.runner import run_micro_batches


def statement_scoring_stream(
    spark: SparkSession,
    source: str,
    inbox: str,
    output: str,
    pii_output: str,
    model: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Score statements as they are uploaded, and track each borrower's first and latest scores.

    Upserts ``borrower_scores`` and appends to ``statement_decisions`` and ``unscored_statements`` in ``output``, and
    appends to ``sensitive_info`` in ``pii_output``, which no other job may write to concurrently. First and latest
    scores are determined by upload time, not arrival order.
    """
    source_store = Store(spark, source)
    output_store = Store(spark, output, sole_writer=True)
    pii_store = open_pii_store(output_store, pii_output, sole_writer=True)
    categories_df = source_store.read("merchant_categories")
    risk_model = load_model(spark, model or source_store.locate("model_trees"))
    merge_aggregations = {"scored_uploads": "sum", "first": "min", "latest": "max"}

    def process_batch(uploads_df: DataFrame, batch_id: int) -> None:
        credit_df = filter_by_keys(
            source_store.read("credit_data"),
            uploads_df.select("user_id").distinct(),
            "user_id",
        )
        scored_df = score_statements(uploads_df, credit_df, categories_df, risk_model)
        decisions_df = output_store.append("statement_decisions", scored_df, batch_id)
        score_struct = struct("uploaded_at", "statement_id", "probability")
        borrower_scores_df = (
            decisions_df.dropna(subset=["user_id", "probability"])
            .groupBy("user_id")
            .agg(
                count("*").alias("scored_uploads"),
                F.min(score_struct).alias("first"),
                F.max(score_struct).alias("latest"),
            )
        )
        writes = (
            lambda: output_store.upsert(
                "borrower_scores",
                borrower_scores_df,
                ["user_id"],
                batch_id,
                merge_aggregations,
            ),
            lambda: output_store.append(
                "unscored_statements", filter_unscored(decisions_df), batch_id
            ),
            lambda: append_new_pii(pii_store, uploads_df),
        )
        run_concurrently(spark, writes)

    run_micro_batches(
        read_inbox_stream(spark, inbox, STATEMENT_SCHEMA, files_per_batch),
        process_batch,
        output_store,
        "statement_scoring",
        trigger_interval,
    )
    return output_store.read("borrower_scores").select(
        "user_id",
        "scored_uploads",
        "latest.statement_id",
        "latest.probability",
        classify_risk("latest.probability").alias("prediction"),
        col("first.probability").alias("first_probability"),
    )
