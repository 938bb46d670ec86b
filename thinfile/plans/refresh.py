"""Incremental refresh of behaviour features from new ledger rows."""

import json
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, current_timestamp, lit, max_by

from thinfile.functions.numeric import named
from thinfile.operators import behavior, ledger
from thinfile.operators.joins import filter_by_keys
from thinfile.plans.inputs import FEATURE_TABLE
from thinfile.schemas import LEDGER_SCHEMA, PROFILE_COLUMNS
from thinfile.session import checkpoint
from thinfile.sources.store import Store, read_path
from thinfile.sources.weights import load_weights

ACTIVITY_TABLE = "monthly_activity"
MONTHS_TABLE = "ledger_months"
LOADS_TABLE = "applied_loads"


class ActivityUpdate(NamedTuple):
    """Result of merging a batch: the state store, the number of months seen so far, and the affected users."""

    state: Store
    months: int
    users: DataFrame

    def features(self, profiles: DataFrame) -> DataFrame:
        """Compute behaviour features for the given stored profiles.

        For a small set of profiles, only their activity rows are shuffled.
        """
        activity = self.state.read_part(
            ACTIVITY_TABLE, lambda df: filter_by_keys(df, profiles, "user_id")
        )
        return behavior.activity_features(activity, lit(self.months))


def merge_activity_batch(
    state_store: Store, transactions: DataFrame, batch_id: int | str
) -> ActivityUpdate:
    """Merge a batch of categorized transactions into the stored totals per user and month.

    Late-arriving rows count towards their booking month. The merge is idempotent: replaying a completed or failed
    batch does not double count.
    """
    keys = ["user_id", "month_no"]
    activity = behavior.monthly_activity(transactions)
    aggregations = {name: "sum" for name in activity.columns if name not in keys}
    upserted = state_store.upsert(
        ACTIVITY_TABLE, activity, keys, batch_id, aggregations
    )
    state_store.upsert(
        MONTHS_TABLE, upserted.select("month_no").distinct(), ["month_no"], batch_id
    )
    return ActivityUpdate(
        state_store, state_store.read(MONTHS_TABLE).count(), upserted.select("user_id")
    )


def _get_stored_feature_basis(state_store: Store) -> str | None:
    """Return the month count and weights used for the stored features as JSON, or None before the first load."""
    if not state_store.holds(LOADS_TABLE):
        return None
    return state_store.read(LOADS_TABLE).agg(max_by("basis", "applied_at")).first()[0]


def _find_stale_profiles(
    profiles: DataFrame, stored_features: DataFrame, update: ActivityUpdate
) -> DataFrame:
    """Return profiles that have new ledger rows, are new, or have changed since their features were stored."""
    changed_profiles = (
        profiles.select(*PROFILE_COLUMNS)
        .fillna(0)
        .subtract(stored_features.select(*PROFILE_COLUMNS))
    )
    return checkpoint(
        profiles.join(
            update.users.union(changed_profiles.select("user_id")),
            "user_id",
            "left_semi",
        )
    )


def refresh_behavior_features(
    spark: SparkSession,
    source: str,
    load_path: str,
    load_id: str,
    state_path: str,
    weights_file: str | None = None,
) -> DataFrame:
    """Incrementally update ``ml_training_data`` in ``state_path`` from one ledger load, without reading earlier loads.

    ``source`` contains the profiles and the merchant taxonomy. Only users with new rows or a changed profile are
    upserted, unless a new month or new weights require a full refresh. Loads already recorded in ``applied_loads``
    are skipped, and an interrupted run is safe to retry.
    """
    source_store = Store(spark, source)
    state_store = Store(spark, state_path)
    if state_store.holds(LOADS_TABLE, load_id):
        return state_store.read(FEATURE_TABLE)

    weights = load_weights(spark, weights_file, behavior.BehaviorWeights)
    transactions = read_path(spark, load_path, LEDGER_SCHEMA, table="upi_transactions")
    profiles = source_store.read("credit_data")
    update = merge_activity_batch(
        state_store,
        ledger.categorize(transactions, source_store.read("merchant_categories")),
        load_id,
    )
    feature_basis = json.dumps({"months": update.months, **asdict(weights)})
    if feature_basis == _get_stored_feature_basis(state_store):
        profiles = _find_stale_profiles(
            profiles, state_store.read(FEATURE_TABLE), update
        )
    refreshed = behavior.build_behavior_table(
        profiles, update.features(profiles), weights
    )
    state_store.upsert(FEATURE_TABLE, refreshed, ["user_id"])

    audit_columns = {
        "load_id": lit(load_id),
        "path": lit(str(load_path)),
        "n_rows": count("*"),
        "basis": lit(feature_basis),
        "applied_at": current_timestamp(),
    }
    state_store.append(LOADS_TABLE, transactions.agg(*named(audit_columns)), load_id)
    return state_store.read(FEATURE_TABLE)
