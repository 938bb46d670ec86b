"""Rule-based scorecards. Each only adds columns to its input and applies the same logic in training and scoring."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, ceil, coalesce, col, lit, when

from thinfile.functions import bands
from thinfile.functions.numeric import finite_or_null, total, weighted_sum


class RiskBand(NamedTuple):
    """Rule that bins a measure into risk level 0, 1 or 2 using two thresholds."""

    measure: str
    low: float
    high: float
    rising: bool

    def risk(self) -> Column:
        """Return the risk level of each row, or null where the measure is missing."""
        return bands.risk_band(*self)


# Source column and thresholds for each risk band, and whether risk increases with the value.
RISK_BANDS = {
    "debt_risk": RiskBand("debt_burden", 0.4, 0.6, rising=True),
    "utility_risk": RiskBand("utility_payment_ratio", 0.6, 0.9, rising=False),
    "asset_diversity_risk": RiskBand("asset_diversity", 1, 4, rising=False),
    "earner_density_risk": RiskBand("earner_density", 1.5, 2, rising=False),
    "app_diversity_risk": RiskBand("app_diversity", 10, 25, rising=False),
    "clickstream_risk": RiskBand("clickstream_volatility", 0.3, 0.6, rising=True),
    "bnpl_risk": RiskBand("bnpl_repayment_rate", 0.5, 0.8, rising=False),
    "peer_risk": RiskBand("peer_default_exposure", 0.2, 0.5, rising=True),
    "financial_coping_risk": RiskBand("financial_coping_ability", 3, 4, rising=False),
    "unemployment_risk": RiskBand("local_unemployment_rate", 0.12, 0.2, rising=True),
    "urban_risk": RiskBand("urbanization_score", 0.6, 0.8, rising=False),
}
TAX_TIMELINESS_BAND = RiskBand("tax_payment_timeliness", 0.7, 0.9, rising=False)

# Source spending tier column for each risk that is assessed relative to income.
SPENDING_RISKS = {
    "ott_risk": "ott_spending_tier",
    "food_risk": "food_delivery_tier",
    "ride_risk": "ride_hailing_tier",
}

# Points per risk level in the full scorecard (total from 0 to 32.4) and in the compact scorecard.
FULL_WEIGHTS = {
    "debt_risk": 1.3,
    "utility_risk": 1.3,
    "asset_diversity_risk": 1.3,
    "earner_density_risk": 1.3,
    "income_tier_risk": 1.2,
    "device_risk": 1.0,
    "app_diversity_risk": 1.0,
    "clickstream_risk": 1.0,
    "bnpl_risk": 1.0,
    "peer_risk": 1.0,
    "financial_coping_risk": 1.0,
    "ott_risk": 0.8,
    "food_risk": 0.8,
    "ride_risk": 0.8,
    "unemployment_risk": 0.7,
    "urban_risk": 0.7,
}
COMPACT_WEIGHTS = {
    "debt_risk": 1.3,
    "income_tier_risk": 1.2,
    "tax_timeliness_risk": 1.5,
}

FULL_SCORECARD = (
    *RISK_BANDS,
    "income_tier_risk",
    "device_risk",
    *SPENDING_RISKS,
    "total_risk",
    "default_prob",
)
COMPACT_SCORECARD = (*COMPACT_WEIGHTS, "total_risk", "default_prob")
CORE_RISKS = ("debt_risk", "utility_risk", "bnpl_risk", "peer_risk")
BEHAVIORAL_RISKS = (
    "device_risk",
    "app_diversity_risk",
    "clickstream_risk",
    "bnpl_risk",
    "peer_risk",
    "financial_coping_risk",
)


class TierScale(NamedTuple):
    """Tier numbering of a profile source. Without a device band, the device tier is used as the risk level."""

    top_income_tier: int
    device_band: RiskBand | None

    def risks(self) -> dict[str, Column]:
        """Return ``income_tier_risk`` and ``device_risk``, normalised so that 0 is the lowest risk on every scale."""
        return {
            "income_tier_risk": self.top_income_tier - col("income_tier"),
            "device_risk": (
                self.device_band.risk() if self.device_band else col("device_tier")
            ),
        }


SCORECARD_SCALE = TierScale(2, None)
PERSONA_SCALE = TierScale(3, RiskBand("device_tier", 3, 5, rising=False))
SERVICE_SCALE = TierScale(2, RiskBand("device_tier", 1, 2, rising=False))


@dataclass(frozen=True)
class ExpertWeights:
    """Underwriter-defined weights for five risk groups."""

    debt_risk: float = 0.3
    income_tier_risk: float = 0.25
    utility_risk: float = 0.15
    spending_risk: float = 0.1
    behavioral_risk: float = 0.2


def with_risk_bands(df: DataFrame) -> DataFrame:
    """Add a column for each of the eleven ``RISK_BANDS``."""
    return df.withColumns({name: band.risk() for name, band in RISK_BANDS.items()})


def with_composite_income_tier(questionnaires: DataFrame) -> DataFrame:
    """Add ``income_tier`` from four income stability indicators: 0 if none is met, 1 if one or two are, else 2."""
    indicators = (
        finite_or_null("income_consistency") >= 0.7,
        col("formal_income_evidence") == 3,
        finite_or_null("skill_spend") >= 1000,
        finite_or_null("employment_tenure") > 24,
    )
    indicator_count = total(when(indicator, 1).otherwise(0) for indicator in indicators)
    return questionnaires.withColumn(
        "income_tier", ceil(indicator_count / 2).cast("int")
    )


def _with_total_risk(df: DataFrame, weights: dict[str, float]) -> DataFrame:
    scored = df.withColumn("total_risk", weighted_sum(weights))
    return scored.withColumn("default_prob", bands.default_probability("total_risk"))


def full_scorecard(df: DataFrame) -> DataFrame:
    """Add sixteen risk columns, ``total_risk`` and ``default_prob``. The last two are null if any risk is null."""
    spending_risks = {
        name: bands.contextual_risk(tier, "income_tier")
        for name, tier in SPENDING_RISKS.items()
    }
    return _with_total_risk(
        with_risk_bands(df).withColumns({**SCORECARD_SCALE.risks(), **spending_risks}),
        FULL_WEIGHTS,
    )


def with_scorecard_contributions(
    scored: DataFrame, weights: dict[str, float] = FULL_WEIGHTS
) -> DataFrame:
    """Add model-style explanation columns: risk levels as ``feature_values`` and their points as ``contributions``."""
    feature_values = array(*weights).cast("array<double>")
    contributions = array(*(col(name) * weight for name, weight in weights.items()))
    return scored.withColumns(
        {"feature_values": feature_values, "contributions": contributions}
    )


def questionnaire_scorecard(questionnaires: DataFrame) -> DataFrame:
    """Derive the income tier for profiles that lack one, then apply the full scorecard."""
    return full_scorecard(with_composite_income_tier(questionnaires))


def compact_scorecard(df: DataFrame) -> DataFrame:
    """Add the debt, income and tax timeliness risks, their weighted total and the default probability."""
    risks = {
        "debt_risk": RISK_BANDS["debt_risk"].risk(),
        "income_tier_risk": SCORECARD_SCALE.risks()["income_tier_risk"],
        "tax_timeliness_risk": TAX_TIMELINESS_BAND.risk(),
    }
    return _with_total_risk(df.withColumns(risks), COMPACT_WEIGHTS)


def with_expert_weighted_risk(
    scored: DataFrame, weights: ExpertWeights = ExpertWeights()
) -> DataFrame:
    """Rebin ``debt_risk`` into five levels and add ``custom_weighted_risk`` to the full scorecard's output.

    Null risks count as 0 in the spending and behavioural group sums.
    """
    with_group_sums = scored.withColumns(
        {
            "debt_risk": bands.granular_debt_risk("debt_burden"),
            "spending_risk_sum": total(
                coalesce(name, lit(0)) for name in SPENDING_RISKS
            ),
            "behavioral_risk_sum": total(
                coalesce(name, lit(0)) for name in BEHAVIORAL_RISKS
            ),
        }
    )
    weighted_risk = weighted_sum(
        {
            "debt_risk": weights.debt_risk,
            "income_tier_risk": weights.income_tier_risk,
            "utility_risk": weights.utility_risk,
            "spending_risk_sum": weights.spending_risk,
            "behavioral_risk_sum": weights.behavioral_risk,
        }
    )
    return with_group_sums.withColumn("custom_weighted_risk", weighted_risk)


def with_expert_features(df: DataFrame, weights: ExpertWeights) -> DataFrame:
    """Add the expert model's features: the full scorecard's risks, the expert-weighted risk and the age group."""
    return with_expert_weighted_risk(full_scorecard(df), weights).withColumn(
        "age_group", bands.age_group("age")
    )


def with_risk_features(df: DataFrame, scale: TierScale) -> DataFrame:
    """Add the age group, the ``CORE_RISKS``, and the income and device risks on the given scale."""
    core_risks = {name: RISK_BANDS[name].risk() for name in CORE_RISKS}
    return df.withColumns(
        {"age_group": bands.age_group("age"), **core_risks, **scale.risks()}
    )


def with_service_features(df: DataFrame) -> DataFrame:
    """Add the risk features on the scoring service's tier scale, then apply the compact scorecard."""
    return compact_scorecard(with_risk_features(df, SERVICE_SCALE))
