"""Schemas and category values for the lender's input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Categories for ledger descriptions; the last one is the fallback for unmapped descriptions.
LEDGER_CATEGORIES = (
    "income",
    "utility",
    "food",
    "ott",
    "ride_hailing",
    "loan_emi",
    "bnpl_emi",
    "skill_spend",
    "shopping",
    "medical",
    "misc",
)

# Categories for free text on bank statements; the last one is the fallback for unrecognized text.
STATEMENT_CATEGORIES = (
    "income",
    "utility",
    "food",
    "ott",
    "ride_hailing",
    "loan_emi",
    "bnpl_emi",
    "skill_spend",
    "savings",
    "tax",
    "misc_debit",
)

_RISK_SIGNAL_FIELDS = dict(
    clickstream_volatility=DOUBLE,
    peer_default_exposure=DOUBLE,
    financial_coping_ability=INT,
    asset_diversity=INT,
    earner_density=INT,
    urbanization_score=DOUBLE,
    local_unemployment_rate=DOUBLE,
)

_SPENDING_HABIT_FIELDS = dict(
    ott_spending_tier=INT,
    food_delivery_tier=INT,
    ride_hailing_tier=INT,
    skill_spend=DOUBLE,
    bnpl_repayment_rate=DOUBLE,
    debt_burden=DOUBLE,
    utility_payment_ratio=DOUBLE,
)

_STATED_RATE_FIELDS = dict(
    bnpl_repayment_rate=DOUBLE,
    stated_utility_ratio=DOUBLE,
    tax_payment_timeliness=DOUBLE,
)

PROFILE_SCHEMA = _table(
    user_id=LONG,
    monthly_income_rs=DOUBLE,
    income_tier=INT,
    age=INT,
    gender=STRING,
    income_stability_type=STRING,
    device_tier=INT,
    app_diversity=INT,
    **_RISK_SIGNAL_FIELDS,
    **_STATED_RATE_FIELDS,
)

# Profile columns included in feature tables; borrowers' self-reported rates are excluded.
PROFILE_COLUMNS = tuple(
    name for name in PROFILE_SCHEMA.names if name not in _STATED_RATE_FIELDS
)

# Ledger-derived features added to each profile in the behavior table.
BEHAVIOR_FEATURES = (
    "total_income",
    "total_debits",
    "income_consistency_score",
    "avg_monthly_food",
    "avg_monthly_ott",
    "loan_repayment_consistency",
    "bnpl_repayment_consistency",
    "debt_burden_ratio",
)

BEHAVIOR_SCHEMA = _table(
    **{name: PROFILE_SCHEMA[name].dataType for name in PROFILE_COLUMNS},
    **dict.fromkeys(BEHAVIOR_FEATURES, DOUBLE),
)

LEDGER_SCHEMA = _table(
    user_id=LONG,
    month_no=INT,
    description=STRING,
    amount=DOUBLE,
    txn_type=STRING,
    on_maternity_leave=INT,
    txn_date=STRING,
    received_at=TIMESTAMP,
)

LEGACY_LEDGER_SCHEMA = _table(
    user_id=LONG, date=STRING, description=STRING, amount=DOUBLE, type=STRING
)

TAXONOMY_SCHEMA = _table(description=STRING, category=STRING, statement_category=STRING)

APP_USAGE_SCHEMA = _table(
    user_id=LONG,
    avg_daily_screen_time_mins=DOUBLE,
    app_diversity_count=INT,
    minutes_social=DOUBLE,
    minutes_entertainment=DOUBLE,
    minutes_productivity=DOUBLE,
    minutes_finance=DOUBLE,
    minutes_shopping=DOUBLE,
    minutes_utility=DOUBLE,
    minutes_other=DOUBLE,
)

QUESTIONNAIRE_SCHEMA = _table(
    user_id=LONG,
    age=INT,
    monthly_income_rs=DOUBLE,
    income_consistency=DOUBLE,
    formal_income_evidence=INT,
    employment_tenure=DOUBLE,
    device_tier=INT,
    app_diversity=INT,
    **{**_RISK_SIGNAL_FIELDS, "earner_density": DOUBLE},
    **_SPENDING_HABIT_FIELDS,
    loan_default=INT,
)

PERSONA_SCHEMA = _table(
    user_id=LONG,
    monthly_income_rs=DOUBLE,
    income_tier=INT,
    age=INT,
    employment_tenure=DOUBLE,
    device_tier=INT,
    app_diversity=INT,
    **_RISK_SIGNAL_FIELDS,
    income_tax_paid=DOUBLE,
    tax_payment_timeliness=DOUBLE,
    **_SPENDING_HABIT_FIELDS,
    transaction_to_income_ratio=DOUBLE,
    loan_repaid=INT,
    is_live_user=INT,
)

STATEMENT_SCHEMA = _table(
    statement_id=LONG, user_id=LONG, uploaded_at=TIMESTAMP, pages=ArrayType(STRING)
)

STATEMENT_TRANSACTION_SCHEMA = _table(
    statement_id=LONG,
    line_no=INT,
    txn_date=DateType(),
    description=STRING,
    withdrawal=DOUBLE,
    deposit=DOUBLE,
    balance=DOUBLE,
)

CLASSIFIER_LOG_SCHEMA = _table(call_id=LONG, description=STRING, reply=STRING)

APPLICATION_SCHEMA = _table(
    application_id=LONG,
    user_id=LONG,
    channel=STRING,
    submitted_at=TIMESTAMP,
    payload=STRING,
)

TREE_SCHEMA = _table(
    tree_id=LONG,
    nodes=ArrayType(
        _table(
            feature=STRING,
            threshold=DOUBLE,
            left_child=INT,
            right_child=INT,
            leaf_value=DOUBLE,
            cover=DOUBLE,
        )
    ),
)

LOAN_SCHEMA = _table(
    loan_id=LONG,
    user_id=LONG,
    start_month=INT,
    origination_prob=DOUBLE,
    challenger_prob=DOUBLE,
    loan_repaid=INT,
)

FEEDBACK_SCHEMA = _table(
    feedback_id=LONG,
    user_id=LONG,
    shown_prediction=STRING,
    verdict=STRING,
    verified=BooleanType(),
    reviewed_at=TIMESTAMP,
    remarks=STRING,
)

TABLE_SCHEMAS = {
    "credit_data": PROFILE_SCHEMA,
    "upi_transactions": LEDGER_SCHEMA,
    "merchant_categories": TAXONOMY_SCHEMA,
    "digital_footprint": APP_USAGE_SCHEMA,
    "survey_profiles": QUESTIONNAIRE_SCHEMA,
    "persona_profiles": PERSONA_SCHEMA,
    "bank_statements": STATEMENT_SCHEMA,
    "classifier_log": CLASSIFIER_LOG_SCHEMA,
    "loan_applications": APPLICATION_SCHEMA,
    "model_trees": TREE_SCHEMA,
    "loan_book": LOAN_SCHEMA,
    "analyst_feedback": FEEDBACK_SCHEMA,
}

# Maps current ledger column names to the names used in legacy exports.
LEGACY_COLUMN_NAMES = {"month_no": "month", "txn_type": "type", "txn_date": "date"}

# Columns missing from legacy exports; they are read as null.
OPTIONAL_COLUMNS = frozenset(
    {
        "on_maternity_leave",
        "txn_date",
        "received_at",
        "is_live_user",
        *_STATED_RATE_FIELDS,
    }
)
