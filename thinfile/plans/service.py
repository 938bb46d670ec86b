"""Jobs for the scoring service, which takes nine raw numeric fields and returns a predicted class and probability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from thinfile.functions.bands import AGE_GROUPS
from thinfile.functions.decisions import predicted_class
from thinfile.functions.numeric import named
from thinfile.models.model import load_bundle
from thinfile.models.training import BEHAVIOR_BOOSTING, BoostingConfig, fit_model
from thinfile.operators import applications, indicators, scorecards
from thinfile.operators.encoding import Encoding
from thinfile.operators.labels import LABEL, borrower_outcomes
from thinfile.plans.applications import DECISION_TABLE, write_responses
from thinfile.plans.inputs import load_categorized_ledger
from thinfile.session import checkpoint
from thinfile.sources.requests import read_requests
from thinfile.sources.store import Store

SERVICE_CHANNEL = "service"
REQUIRED_FIELDS = applications.REQUIRED_NUMBERS[SERVICE_CHANNEL]
RISK_COLUMNS = (
    *scorecards.CORE_RISKS,
    "device_risk",
    "tax_timeliness_risk",
    "total_risk",
    "default_prob",
)
DERIVED_COLUMNS = ("age_group", *RISK_COLUMNS)
SERVICE_ENCODING = Encoding(
    (*REQUIRED_FIELDS, *RISK_COLUMNS), {"age_group": AGE_GROUPS}
)


def fit_service_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boosting: BoostingConfig = BEHAVIOR_BOOSTING,
) -> str:
    """Train the service model on all borrowers with a closed loan and return the directory it is saved in.

    Each run writes a new numbered ``service_results`` directory. Debt burden and repayment rates are derived from
    the ledger, as in the compact scorecard.
    """
    source_store = Store(spark, source)
    labeled_df = source_store.read("credit_data").join(
        borrower_outcomes(source_store.read("loan_book")), "user_id"
    )
    indicators_df = indicators.with_compact_indicators(
        indicators.with_totals(labeled_df, load_categorized_ledger(source_store))
    )
    train_df = checkpoint(
        scorecards.with_service_features(
            indicators_df.select("user_id", LABEL, *REQUIRED_FIELDS)
        )
    )
    model = fit_model(train_df, SERVICE_ENCODING, boosting, label_source="observed")
    model_store = Store(spark, output).numbered("service_results")
    model.save(model_store)
    return model_store.location


def answer_service_requests(
    spark: SparkSession, requests: str, model: str, output: str | None = None
) -> DataFrame:
    """Validate and score the service requests at ``requests`` with the model saved in the ``model`` directory.

    Overwrites ``decisions``, ``responses`` and ``rejected_applications`` in ``output``.
    """
    output_store = Store(spark, output)
    risk_model = load_bundle(spark, model)
    deduped_df = applications.distinct_requests(
        read_requests(spark, requests), SERVICE_CHANNEL
    )
    validated_df = applications.require(
        applications.validate(deduped_df, REQUIRED_FIELDS, texts=()), REQUIRED_FIELDS
    )
    response_col = struct(
        col("probability").alias("probability_of_default"),
        predicted_class("probability").alias("prediction"),
    )
    output_cols = {name: col(name) for name in DERIVED_COLUMNS} | {
        "response": response_col
    }
    scored_df = risk_model.score(scorecards.with_service_features(validated_df)).select(
        "application_id",
        "channel",
        "error",
        "payload",
        *named(
            {
                name: applications.if_accepted(column)
                for name, column in output_cols.items()
            }
        ),
    )
    decisions_df = output_store.replace(DECISION_TABLE, scored_df)
    write_responses(output_store, decisions_df)
    return decisions_df.select(
        "application_id", "error", *DERIVED_COLUMNS, "response.*"
    )


def score_service_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boosting: BoostingConfig = BEHAVIOR_BOOSTING,
) -> DataFrame:
    """Train and save the service model, then score the stored requests from the 'service' channel."""
    output_store = Store(spark, output)
    model_path = fit_service_model(spark, source, output_store.location, boosting)
    return answer_service_requests(
        spark,
        Store(spark, source).locate("loan_applications"),
        model_path,
        output_store.location,
    )
