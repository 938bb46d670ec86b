"""Jobs that process uploaded bank statements. Extracted PII is always written to a separate location."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from thinfile.errors import InvalidInputError
from thinfile.functions.decisions import classify_risk
from thinfile.functions.numeric import named
from thinfile.models.explanations import contribution_map
from thinfile.models.model import RiskModel, load_model
from thinfile.operators import categorization, reconciliation, statements
from thinfile.operators.joins import filter_by_keys
from thinfile.schemas import (
    BEHAVIOR_FEATURES,
    STATEMENT_TRANSACTION_SCHEMA,
    STATEMENT_SCHEMA,
)
from thinfile.session import checkpoint, run_concurrently
from thinfile.sources.bucketed import BucketedStore
from thinfile.sources.statement_files import (
    PageExtractor,
    make_pdf_extractor,
    read_pages,
)
from thinfile.sources.store import Store, read_path

PII_TABLE, PII_KEY = "sensitive_info", "pii_id"
CLEANED_TABLE = "cleaned_transactions"
CATEGORIZED_TABLE = "categorized_transactions"
REPLY_TABLE = "classifier_replies"
LINES_TABLE = "statement_lines"
LEDGER_TABLE = "statement_ledger"


def open_pii_store(
    output_store: Store, pii_output: str | None, sole_writer: bool = False
) -> BucketedStore:
    """Open the PII store, rejecting a path that equals or is nested under that of ``output_store``."""
    pii_store = BucketedStore(output_store.spark, pii_output, PII_KEY, sole_writer)
    if pii_store.path("").startswith(output_store.path("")):
        raise InvalidInputError(
            "Personal data needs a location apart from the other outputs"
        )
    return pii_store


def append_new_pii(pii_store: BucketedStore, statements_df: DataFrame) -> None:
    """Idempotently append PII to ``sensitive_info``, skipping statement texts whose PII is already stored."""
    pii_store.append_new(PII_TABLE, statements.extract_pii(statements_df))


def score_statements(
    statements_df: DataFrame,
    profiles_df: DataFrame,
    taxonomy_df: DataFrame,
    model: RiskModel,
) -> DataFrame:
    """Return each statement's features, decision and contributions. Those with no usable transactions are unscored."""
    features_df = statements.build_statement_features(
        statements_df, profiles_df, taxonomy_df
    )
    decision_cols = {
        "probability": col("probability"),
        "prediction": classify_risk("probability"),
        "base_value": col("base_value"),
        "contributions": contribution_map(model.features),
    }
    masked_cols = {
        name: when(col("months") > 0, column) for name, column in decision_cols.items()
    }
    passthrough_cols = (
        "statement_id",
        "user_id",
        "uploaded_at",
        "months",
        *BEHAVIOR_FEATURES,
    )
    return model.explain(features_df).select(*passthrough_cols, *named(masked_cols))


def filter_unscored(decisions_df: DataFrame) -> DataFrame:
    """Return the statements that were not scored."""
    return decisions_df.where(col("probability").isNull()).select(
        "statement_id", "user_id", "uploaded_at"
    )


def store_statement_pii(
    spark: SparkSession, source: str, pii_output: str | None = None
) -> DataFrame:
    """Append each new statement's holder name, account number and IFSC code to ``sensitive_info`` in ``pii_output``."""
    pii_store = BucketedStore(spark, pii_output, PII_KEY)
    append_new_pii(pii_store, Store(spark, source).read("bank_statements"))
    return pii_store.read(PII_TABLE)


def statement_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pii_output: str | None = None,
) -> DataFrame:
    """Parse statements into cleaned transactions and store the account holders' PII separately.

    Overwrites the CSV tables ``cleaned_transactions`` and ``unreadable_statements`` in ``output``, and appends to
    ``sensitive_info`` in ``pii_output``.
    """
    statements_df = Store(spark, source).read("bank_statements")
    output_store = Store(spark, output)
    pii_store = open_pii_store(output_store, pii_output)
    unreadable_df = statements_df.select(
        "statement_id", statements.detect_read_error().alias("problem")
    ).dropna()
    writes = (
        lambda: output_store.replace(
            CLEANED_TABLE, statements.parse_transactions(statements_df), "csv"
        ),
        lambda: output_store.replace("unreadable_statements", unreadable_df, "csv"),
        lambda: append_new_pii(pii_store, statements_df),
    )
    return run_concurrently(spark, writes)[0]


def reconcile_statements(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    uploads: str | None = None,
) -> DataFrame:
    """Reconcile each statement's amounts against its running balance and quarantine statements that fail.

    ``uploads`` defaults to the statements in ``source``. Overwrites ``balanced_transactions`` (ready for scoring),
    ``statements_for_review`` and ``balance_breaks`` in ``output``. None of them contains PII from the header.
    """
    statements_df = read_path(
        spark,
        uploads or Store(spark, source).locate("bank_statements"),
        STATEMENT_SCHEMA,
    )
    checked_df = checkpoint(
        reconciliation.with_balance_checks(statements.parse_transactions(statements_df))
    )
    output_store = Store(spark, output)
    status_df = checkpoint(reconciliation.verdicts(statements_df, checked_df))
    is_balanced = col("status") == reconciliation.BALANCED
    balanced_df = checked_df.join(
        status_df.where(is_balanced).select("statement_id", "user_id"), "statement_id"
    )
    output_tables = {
        "balanced_transactions": balanced_df.select(
            *STATEMENT_TRANSACTION_SCHEMA.names, "user_id"
        ),
        "statements_for_review": status_df.where(~is_balanced),
        "balance_breaks": checked_df.where("is_break").select(
            "statement_id", "line_no", "expected_balance", "balance"
        ),
    }
    run_concurrently(
        spark,
        [partial(output_store.replace, name, df) for name, df in output_tables.items()],
    )
    return status_df


def categorize_by_keyword(spark: SparkSession, source: str) -> DataFrame:
    """Categorize statement transactions by the longest matching merchant keyword, without an external classifier."""
    source_store = Store(spark, source)
    transactions_df = statements.parse_transactions(
        source_store.read("bank_statements")
    )
    categorized_df = categorization.categorize_by_keyword(
        transactions_df, source_store.read("merchant_categories")
    )
    return categorized_df.select(
        "statement_id", "line_no", "description", "keyword", "category"
    )


def statement_series_features(spark: SparkSession, source: str) -> DataFrame:
    """Build the 85 time-series features from each statement alone, for applicants with no ledger history."""
    source_store = Store(spark, source)
    return statements.build_timeseries_features(
        source_store.read("bank_statements"), source_store.read("merchant_categories")
    )


def normalize_classifier_replies(spark: SparkSession, source: str) -> DataFrame:
    """Return the normalized category and outcome (accepted, unlisted or failed) of each logged classifier call."""
    calls_df = categorization.normalize_replies(
        Store(spark, source).read("classifier_log")
    )
    return calls_df.select("call_id", "category", "outcome")


def categorize_transactions(
    spark: SparkSession,
    transactions: str,
    classifier: categorization.Classifier,
    output: str | None = None,
) -> DataFrame:
    """Categorize the cleaned transactions at ``transactions`` using a classifier.

    Each distinct description is sent once. Replies are cached in ``classifier_replies``, so later runs send only new
    descriptions and those whose call failed. Overwrites the CSV table ``categorized_transactions`` in ``output``.
    """
    output_store = Store(spark, output)
    transactions_df = checkpoint(
        read_path(spark, transactions, STATEMENT_TRANSACTION_SCHEMA)
    )
    pending_df = categorization.distinct_descriptions(transactions_df)
    if output_store.holds(REPLY_TABLE):
        pending_df = pending_df.join(
            output_store.read(REPLY_TABLE), "description", "left_anti"
        )
    output_store.append(
        REPLY_TABLE, classifier(pending_df).select("description", "reply").dropna()
    )
    return output_store.replace(
        CATEGORIZED_TABLE,
        categorization.apply_replies(transactions_df, output_store.read(REPLY_TABLE)),
        "csv",
    )


def statement_categorize(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Categorize all statement transactions by replaying the replies in ``classifier_log``, with no external calls."""
    source_store = Store(spark, source)
    output_store = Store(spark, output)
    output_store.replace(
        CLEANED_TABLE,
        statements.parse_transactions(source_store.read("bank_statements")),
        "csv",
    )
    classifier = categorization.make_replay_classifier(
        source_store.read("classifier_log")
    )
    categorized_df = categorize_transactions(
        spark, output_store.path(CLEANED_TABLE), classifier, output_store.location
    )
    return categorized_df.drop(*statements.AMOUNT_COLUMNS)


def categorize_with_language_model(
    spark: SparkSession,
    transactions: str,
    complete: Callable[[str], str],
    output: str | None = None,
    calls_per_task: int = 8,
) -> DataFrame:
    """Categorize cleaned transactions with a hosted LLM. ``complete`` sends one prompt and returns the completion."""
    classifier = categorization.make_llm_classifier(complete, calls_per_task)
    return categorize_transactions(spark, transactions, classifier, output)


def statement_to_score(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pii_output: str | None = None,
    uploads: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score each uploaded statement end to end, producing a decision with feature contributions.

    ``uploads`` and ``model`` are paths that default to the statements and the deployed model in ``source``, which
    also contains the profiles and the taxonomy. Overwrites ``statement_decisions`` and ``unscored_statements`` in
    ``output``, and appends to ``sensitive_info`` in ``pii_output``.
    """
    source_store = Store(spark, source)
    output_store = Store(spark, output)
    pii_store = open_pii_store(output_store, pii_output)
    statements_df = read_path(
        spark, uploads or source_store.locate("bank_statements"), STATEMENT_SCHEMA
    )
    risk_model = load_model(spark, model or source_store.locate("model_trees"))
    scored_df = score_statements(
        statements_df,
        source_store.read("credit_data"),
        source_store.read("merchant_categories"),
        risk_model,
    )
    writes = (
        lambda: output_store.replace("statement_decisions", scored_df),
        lambda: append_new_pii(pii_store, statements_df),
    )
    decisions_df, _ = run_concurrently(spark, writes)
    output_store.replace("unscored_statements", filter_unscored(decisions_df), "csv")
    return decisions_df.drop("uploaded_at", "base_value", "contributions")


def statements_to_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pii_output: str | None = None,
    uploads: str | None = None,
) -> DataFrame:
    """Merge statements into one categorized ledger per borrower, deduplicating overlapping uploads.

    ``uploads`` is the path of the new statements and defaults to all statements in ``source``. The merge into
    ``statement_ledger`` in ``output`` is idempotent and independent of batching and order. Also writes every upload's
    lines to ``statement_lines``, and statements with no uploader or no dated line to ``unmerged_statements``. PII is
    written to ``pii_output``.
    """
    source_store = Store(spark, source)
    output_store = Store(spark, output)
    pii_store = open_pii_store(output_store, pii_output)
    statements_df = read_path(
        spark, uploads or source_store.locate("bank_statements"), STATEMENT_SCHEMA
    )
    new_lines_df = lines_df = checkpoint(statements.parse_lines_with_ids(statements_df))
    merged_ids_df = lines_df.select("statement_id").distinct()
    if output_store.holds(LINES_TABLE):
        existing_ids_df = filter_by_keys(
            output_store.read(LINES_TABLE).select("statement_id"),
            merged_ids_df,
            "statement_id",
        )
        new_lines_df = lines_df.join(
            existing_ids_df.distinct(), "statement_id", "left_anti"
        )
    output_store.append(LINES_TABLE, new_lines_df)

    affected_lines_df = output_store.read(LINES_TABLE).join(
        lines_df.select("line_id"), "line_id", "left_semi"
    )
    ledger_df = statements.build_deduplicated_ledger(
        affected_lines_df, source_store.read("merchant_categories")
    )
    reject_reason = (
        when(isnull("user_id"), "no uploader")
        .otherwise("no dated line")
        .alias("problem")
    )
    unmerged_df = statements_df.select("statement_id", reject_reason).join(
        merged_ids_df, "statement_id", "left_anti"
    )
    writes = (
        lambda: output_store.upsert(LEDGER_TABLE, ledger_df, ["line_id", "txn_type"]),
        lambda: output_store.upsert(
            "unmerged_statements", unmerged_df, ["statement_id"]
        ),
        lambda: append_new_pii(pii_store, statements_df),
    )
    run_concurrently(spark, writes)
    return output_store.read(LEDGER_TABLE).drop("line_id")


def _write_pages(output_store: Store, files_df: DataFrame) -> DataFrame:
    # Rebalance to avoid writing many small files: the scan packs only a few dozen small input files into each task.
    pages_df = output_store.replace("bank_statements", files_df.hint("rebalance"))
    output_store.replace(
        "failed_files", pages_df.select("statement_id", "path", "error").dropna(), "csv"
    )
    return pages_df


def read_statement_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    extractor: PageExtractor | None = None,
) -> DataFrame:
    """Read the text of each statement file in ``folder``, as UTF-8 or through ``extractor`` for other formats.

    Overwrites ``bank_statements``, the input to the other statement jobs, and ``failed_files``, which records the error
    for each unreadable file. The pages still contain PII, so ``output`` needs the same access controls as the files.
    """
    pages_df = _write_pages(Store(spark, output), read_pages(spark, folder, extractor))
    has_error = col("error").isNotNull()
    return pages_df.select(
        "statement_id",
        statements.concat_statement_pages().alias("text"),
        has_error.alias("failed"),
    )


def extract_pdf_statements(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    extractor: PageExtractor | None = None,
) -> DataFrame:
    """Extract the pages of the PDF files in ``folder`` using ``extractor``, which defaults to pypdf.

    Writes the same tables as ``read_statement_files``.
    """
    files_df = read_pages(
        spark, folder, extractor or make_pdf_extractor(), "*.[pP][dD][fF]"
    )
    return _write_pages(Store(spark, output), files_df).select(
        "statement_id", "pages", "error"
    )
