"""Derived input tables shared by multiple jobs."""

from pyspark.sql import DataFrame

from thinfile.functions.bands import age_group
from thinfile.functions.numeric import named
from thinfile.operators import behavior, ledger
from thinfile.operators.scorecards import RISK_BANDS
from thinfile.sources.store import Store

FEATURE_TABLE = "ml_training_data"

# Attributes that models must not discriminate on.
PROTECTED_ATTRIBUTES = ("gender", "age_group", "region")


def load_categorized_ledger(source_store: Store) -> DataFrame:
    """Load the ledger and assign a category to each transaction."""
    return ledger.categorize(
        source_store.read("upi_transactions"), source_store.read("merchant_categories")
    )


def build_monthly_panel(source_store: Store) -> DataFrame:
    """Aggregate the ledger into category totals per user and month."""
    return ledger.monthly_panel(load_categorized_ledger(source_store))


def build_borrower_features(source_store: Store) -> DataFrame:
    """Build the behaviour feature table for all profiles."""
    return behavior.build_behavior_table(
        source_store.read("credit_data"),
        behavior.paid_month_features(load_categorized_ledger(source_store)),
    )


def build_features_with_protected_attributes(source_store: Store) -> DataFrame:
    """Build the behaviour feature table with all ``PROTECTED_ATTRIBUTES`` columns.

    The added columns are derived from the raw profiles, before nulls are filled with 0.
    """
    protected_columns = {
        "age_group": age_group("age"),
        "region": RISK_BANDS["urban_risk"].risk(),
    }
    return build_borrower_features(source_store).join(
        source_store.read("credit_data").select("user_id", *named(protected_columns)),
        "user_id",
    )
