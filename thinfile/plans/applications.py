"""Jobs that validate, impute and score loan application requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json, when

from thinfile.functions.numeric import named, total
from thinfile.models.explanations import decision_record
from thinfile.models.model import RiskModel, load_model
from thinfile.operators import applications
from thinfile.operators.encoding import Encoding, collect_levels, distinct_levels
from thinfile.session import checkpoint, run_concurrently
from thinfile.sources.requests import read_bare_requests, read_requests
from thinfile.sources.store import Store

FORM_CHANNEL = "form"
DECISION_TABLE = "decisions"
RESPONSE_TABLE = "responses"
REJECTED_TABLE = "rejected_applications"


def score_requests(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Validate, impute, score and explain deduplicated requests. The payload is kept only for rejected requests."""
    validated = applications.validate(
        requests, model.encoding.numeric, list(model.encoding.levels)
    )
    contributions = col("contributions")
    decision_cols = {
        "model_name": lit(model.name),
        "probability": col("probability"),
        "base_value": col("base_value"),
        "contribution_sum": total(
            contributions[index] for index in range(len(model.features))
        ),
        "response": decision_record(model.features),
    }
    return model.explain(applications.complete(validated)).select(
        "application_id",
        "channel",
        "error",
        when(col("error").isNotNull(), col("payload")).alias("payload"),
        *named(
            {
                name: applications.if_accepted(value)
                for name, value in decision_cols.items()
            }
        ),
    )


def format_responses(decisions: DataFrame) -> DataFrame:
    """Return each request's error, or its prediction, both class probabilities as strings and the JSON response."""
    response_json = to_json("response").alias("response")
    return decisions.select(
        "application_id",
        "error",
        "response.prediction",
        "response.confidence_score.*",
        response_json,
    )


def write_responses(output_store: Store, decisions: DataFrame) -> None:
    """Overwrite the JSON Lines tables ``responses`` and ``rejected_applications`` from persisted decisions."""
    responses = applications.accepted(decisions).select("application_id", "response.*")
    writes = (
        lambda: output_store.replace(RESPONSE_TABLE, responses, "json"),
        lambda: output_store.replace(
            REJECTED_TABLE, applications.rejected(decisions), "json"
        ),
    )
    run_concurrently(output_store.spark, writes)


def validate_applications(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and parse the requests, reporting a validation error for each invalid one.

    Overwrites ``accepted_applications`` (all JSON fields as typed columns) and ``rejected_applications`` in ``output``.
    """
    output_store = Store(spark, output)
    requests = applications.distinct_requests(
        Store(spark, source).read("loan_applications")
    )
    validated = checkpoint(applications.validate(requests))
    writes = (
        lambda: output_store.replace(
            "accepted_applications", applications.accepted(validated)
        ),
        lambda: output_store.replace(
            REJECTED_TABLE, applications.rejected(validated), "json"
        ),
    )
    run_concurrently(spark, writes)
    return validated.select(
        "application_id", "deliveries", "error", applications.INCOME, "age", "gender"
    )


def complete_applicants(spark: SparkSession, source: str) -> DataFrame:
    """Return the accepted requests with missing numeric fields imputed from their channel's baseline."""
    requests = applications.distinct_requests(
        Store(spark, source).read("loan_applications")
    )
    valid_requests = applications.accepted(applications.validate(requests, texts=()))
    return applications.complete(valid_requests).select(
        "application_id", *applications.NUMBERS
    )


def one_hot_encode(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit category levels on the profiles and one-hot encode accepted form requests with exactly those levels.

    Overwrites ``category_levels`` in ``output``.
    """
    source_store = Store(spark, source)
    categorical_cols = applications.TEXTS
    levels = Store(spark, output).replace(
        "category_levels",
        distinct_levels(source_store.read("credit_data"), categorical_cols),
    )
    requests = applications.distinct_requests(
        source_store.read("loan_applications"), FORM_CHANNEL
    )
    valid_requests = applications.accepted(applications.validate(requests, numbers=()))
    return Encoding((), collect_levels(levels, categorical_cols)).indicator_rows(
        valid_requests, "application_id"
    )


def answer_applications(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str | None = None,
    bare: bool = False,
) -> DataFrame:
    """Score the form requests at ``requests`` (JSON Lines or a table) with the model bundle or tree table at ``model``.

    Each line follows the ``loan_applications`` schema, or is the raw payload if ``bare`` is set. Overwrites
    ``decisions``, ``responses`` and ``rejected_applications`` in ``output``.
    """
    output_store = Store(spark, output)
    risk_model = load_model(spark, model)
    raw_requests = (
        read_bare_requests(spark, requests, FORM_CHANNEL)
        if bare
        else read_requests(spark, requests)
    )
    form_requests = applications.distinct_requests(raw_requests, FORM_CHANNEL)
    decisions = output_store.replace(
        DECISION_TABLE, score_requests(form_requests, risk_model)
    )
    write_responses(output_store, decisions)
    return format_responses(decisions)


def score_applications(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score the stored form requests with the deployed model and return decisions with explanations."""
    source_store = Store(spark, source)
    return answer_applications(
        spark,
        source_store.locate("loan_applications"),
        source_store.locate("model_trees"),
        output,
    )
