"""Rule-based scoring jobs for ledger and questionnaire data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from thinfile.functions import bands
from thinfile.models import explanations
from thinfile.operators import indicators, scorecards, summaries
from thinfile.operators.ledger import MONTHS_PER_YEAR, categorize
from thinfile.session import checkpoint
from thinfile.sources.store import Store, log_report
from thinfile.sources.weights import load_weights

FULL_INDICATORS = (
    "income_consistency",
    "utility_payment_ratio",
    "debt_burden",
    *indicators.SPENDING_TIERS,
)
COMPACT_INDICATORS = (
    "debt_burden",
    "transaction_to_income_ratio",
    "skill_spend",
    *indicators.SPENDING_TIERS,
    "bnpl_repayment_rate",
    "utility_payment_ratio",
)


def _read_questionnaires(spark: SparkSession, source: str) -> DataFrame:
    return Store(spark, source).read("survey_profiles")


def _read_ledger(source_store: Store) -> DataFrame:
    """Read the ledger without requiring ``month_no``.

    Scorecards take the month count as a parameter, so they also support legacy ledgers that lack this column.
    """
    return source_store.read("upi_transactions", unneeded=["month_no"])


def _load_profiles_with_totals(source_store: Store) -> DataFrame:
    transactions = categorize(
        _read_ledger(source_store), source_store.read("merchant_categories")
    )
    return indicators.with_totals(source_store.read("credit_data"), transactions)


def _publish_with_ledger(
    source_store: Store,
    output: str | None,
    base_name: str,
    results: dict[str, DataFrame],
) -> None:
    Store(source_store.spark, output).numbered(base_name).publish(
        {**results, "upi_transactions": _read_ledger(source_store)}, "csv"
    )


def ledger_indicators(
    spark: SparkSession, source: str, months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Compute the full scorecard's income, utility, debt and spending indicators from a ledger spanning ``months``."""
    return indicators.with_full_indicators(
        _load_profiles_with_totals(Store(spark, source)), months
    ).select("user_id", *FULL_INDICATORS)


def ledger_scorecard_full(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    months: int = MONTHS_PER_YEAR,
    base_name: str = "full_scorecard",
) -> DataFrame:
    """Compute default probabilities from the ledger using the sixteen-band scorecard.

    Writes the scores and the source ledger as CSV to a new versioned ``base_name`` directory.
    """
    source_store = Store(spark, source)
    scored = scorecards.full_scorecard(
        indicators.with_full_indicators(
            _load_profiles_with_totals(source_store), months
        )
    )
    age_group = bands.age_group("age").alias("age_group")
    scored = checkpoint(
        scored.select(
            "user_id", age_group, *FULL_INDICATORS, *scorecards.FULL_SCORECARD
        )
    )
    _publish_with_ledger(source_store, output, base_name, {"scored_profiles": scored})
    return scored


def scorecard_reasons(
    spark: SparkSession,
    source: str,
    months: int = MONTHS_PER_YEAR,
    max_reasons: int = explanations.MAX_REASONS,
) -> DataFrame:
    """Return each borrower's top adverse risk factors on the full scorecard, omitting unscorable borrowers."""
    scored = scorecards.full_scorecard(
        indicators.with_full_indicators(
            _load_profiles_with_totals(Store(spark, source)), months
        )
    )
    explained = scorecards.with_scorecard_contributions(
        checkpoint(scored.select("user_id", *scorecards.FULL_WEIGHTS)).dropna()
    )
    ranked = explanations.top_reasons(
        explained, list(scorecards.FULL_WEIGHTS), reasons=max_reasons
    )
    return ranked.where(col("direction") == "towards").select(
        "user_id",
        "rank_no",
        col("feature").alias("risk"),
        col("feature_value").cast("int").alias("level"),
        col("contribution").alias("points"),
    )


def ledger_scorecard_compact(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    months: int = MONTHS_PER_YEAR,
    base_name: str = "compact_scorecard",
) -> DataFrame:
    """Compute spending tiers, confirmed repayment rates and the three-band default probability from the ledger.

    Writes the scores, the source ledger and the borrower count per debt risk band as CSV to a new versioned
    ``base_name`` directory.
    """
    source_store = Store(spark, source)
    scored = scorecards.compact_scorecard(
        indicators.with_compact_indicators(
            _load_profiles_with_totals(source_store), months
        )
    )
    scored = checkpoint(
        scored.select("user_id", *COMPACT_INDICATORS, *scorecards.COMPACT_SCORECARD)
    )
    counts = scored.groupBy("debt_risk").agg(count("*").alias("borrowers"))
    _publish_with_ledger(
        source_store,
        output,
        base_name,
        {"scored_profiles": scored, "debt_risk_counts": counts},
    )
    log_report("debt_risk_counts", counts)
    return scored


def profile_scorecard(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score questionnaire profiles with the sixteen-band scorecard.

    Overwrites the CSV tables ``scored_profiles`` and ``portfolio_summary`` in ``output``.
    """
    output_store = Store(spark, output)
    scored = scorecards.questionnaire_scorecard(_read_questionnaires(spark, source))
    output_store.replace("scored_profiles", scored, "csv")
    output_store.report("portfolio_summary", summaries.portfolio_summary(scored))
    return scored.select("user_id", "income_tier", *scorecards.FULL_SCORECARD)


def risk_bands(spark: SparkSession, source: str) -> DataFrame:
    """Bucket eleven answers from each questionnaire into risk bands 0, 1 or 2."""
    return scorecards.with_risk_bands(_read_questionnaires(spark, source)).select(
        "user_id", *scorecards.RISK_BANDS
    )


def applicant_tiers(spark: SparkSession, source: str) -> DataFrame:
    """Return each applicant's age group, income tier on every scale, and employment tenure capped by age."""
    return _read_questionnaires(spark, source).select(
        "user_id",
        bands.age_group("age").alias("age_group"),
        *(
            bands.income_tier("monthly_income_rs", scale).alias(f"income_tier_{scale}")
            for scale in bands.INCOME_SCALES
        ),
        bands.cap_tenure("employment_tenure", "age").alias("capped_tenure"),
    )


def expert_weighted_risk(
    spark: SparkSession, source: str, weights_file: str | None = None
) -> DataFrame:
    """Compute an expert-weighted risk score per questionnaire. ``weights_file`` contains ``ExpertWeights`` as JSON."""
    weights = load_weights(spark, weights_file, scorecards.ExpertWeights)
    scored = scorecards.with_expert_weighted_risk(
        scorecards.questionnaire_scorecard(_read_questionnaires(spark, source)), weights
    )
    return scored.select(
        "user_id",
        "debt_risk",
        "spending_risk_sum",
        "behavioral_risk_sum",
        "custom_weighted_risk",
    )


def persona_risk_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the age group and six risk bands for each interviewed borrower."""
    features = scorecards.with_risk_features(
        Store(spark, source).read("persona_profiles"), scorecards.PERSONA_SCALE
    )
    return features.select(
        "user_id",
        "age_group",
        *scorecards.CORE_RISKS,
        "income_tier_risk",
        "device_risk",
    )


def portfolio_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the questionnaire portfolio in one row: size, defaults, default rate, mean risk score and mean age."""
    return summaries.portfolio_summary(
        scorecards.questionnaire_scorecard(_read_questionnaires(spark, source))
    )


def value_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count each age group, debt risk band and transaction description, ranked by descending frequency."""
    source_store = Store(spark, source)
    banded = source_store.read("survey_profiles").withColumns(
        {
            "age_group": bands.age_group("age"),
            "debt_risk": scorecards.RISK_BANDS["debt_risk"].risk(),
        }
    )
    dfs_by_column = {
        "age_group": banded,
        "debt_risk": banded,
        "description": source_store.read("upi_transactions"),
    }
    return summaries.compute_value_distribution(dfs_by_column)
