"""Parse bank statement text into transactions, behaviour features and account holder PII."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    posexplode,
    row_number,
    sha2,
    size,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from thinfile.functions.dates import month_index, parse_statement_date
from thinfile.functions.numeric import named
from thinfile.functions.text import (
    WORD_CHARACTER,
    extract_first_match,
    is_blank,
    parse_amount,
    scrub_description,
    words,
)
from thinfile.operators import behavior, timeseries
from thinfile.operators.categorization import categorize_by_keyword
from thinfile.operators.joins import attach_features, skew_aware_join
from thinfile.operators.ledger import CREDIT, DEBIT, monthly_panel
from thinfile.operators.reshape import stack_rows
from thinfile.schemas import LEDGER_CATEGORIES, PROFILE_COLUMNS, STATEMENT_CATEGORIES

# Regexes that extract the account holder's PII from the statement header.
PII_PATTERNS = {
    "name": r"(?U)Name\s*\n([^\n]+)",
    "account_no": r"(?Ui)account number\s*(\d+)",
    "ifsc_code": rf"(?U)IFSC Code\s*\n({WORD_CHARACTER}+)",
}

# A transaction line starts with a date and ends with these three amounts.
TRANSACTION_LINE_PATTERN = r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}"
AMOUNT_COLUMNS = ("withdrawal", "deposit", "balance")


def concat_statement_pages() -> Column:
    """Concatenate a statement's pages without a separator, since a page can end mid-line. Null if unreadable."""
    return array_join("pages", "")


def detect_read_error() -> Column:
    """Return 'unreadable' or 'blank' for a statement without text, otherwise null."""
    return when(col("pages").isNull(), "unreadable").when(
        is_blank(concat_statement_pages()), "blank"
    )


def extract_pii(statements: DataFrame) -> DataFrame:
    """Extract name, account number and IFSC code per distinct statement text, keeping the lowest ``statement_id``.

    ``pii_id`` is a hash of the text, so it is stable across runs and the text itself is not shuffled.
    """
    texts = statements.select(
        "statement_id", concat_statement_pages().alias("text")
    ).where(~is_blank("text"))
    fields = {
        name: extract_first_match("text", pattern)
        for name, pattern in PII_PATTERNS.items()
    }
    grouped = texts.groupBy(sha2("text", 256).alias("pii_id"), *named(fields))
    return grouped.agg(F.min("statement_id").alias("statement_id")).select(
        "statement_id", "pii_id", *fields
    )


def parse_transactions(statements: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each line that starts with a date into a row, removing payment identifiers. Unparseable fields are null."""
    # Tokenize inside the generator so that it runs once per line, even if downstream filters are pushed down.
    lines = split(concat_statement_pages(), "\n")
    tokenized = transform(
        lines, lambda line: when(line.rlike(TRANSACTION_LINE_PATTERN), words(line))
    )
    exploded = statements.select(
        "statement_id",
        *passthrough_cols,
        posexplode(tokenized).alias("index", "tokens"),
    )
    tokens = col("tokens")
    num_amounts = len(AMOUNT_COLUMNS)
    num_description_tokens = size(tokens) - 1 - num_amounts
    description = array_join(
        F.slice(tokens, 2, greatest(num_description_tokens, lit(0))), " "
    )
    amounts = {
        name: when(
            num_description_tokens >= 0,
            parse_amount(try_element_at(tokens, lit(position - num_amounts))),
        )
        for position, name in enumerate(AMOUNT_COLUMNS)
    }
    return exploded.where(tokens.isNotNull()).select(
        "statement_id",
        *passthrough_cols,
        (col("index") + 1).alias("line_no"),
        parse_statement_date(get(tokens, 0)).alias("txn_date"),
        scrub_description(description).alias("description"),
        *named(amounts),
    )


def _unpivot_credit_debit() -> Column:
    return stack_rows(
        "txn_type",
        {CREDIT: {"amount": col("deposit")}, DEBIT: {"amount": col("withdrawal")}},
    )


def parse_lines_with_ids(statements: DataFrame) -> DataFrame:
    """Parse transaction lines and add ``line_id``, a content hash that is stable across statements.

    Lines without a user or a valid date are dropped. Identical lines within one statement are separate transactions,
    so the hash also includes the occurrence number.
    """
    lines = parse_transactions(statements, "user_id", "uploaded_at").dropna(
        subset=["user_id", "txn_date"]
    )
    # Adding 0.0 normalises -0.00 to 0.0 so that both hash to the same value.
    lines = lines.withColumns({name: col(name) + 0.0 for name in AMOUNT_COLUMNS})
    content_cols = ("user_id", "txn_date", "description", *AMOUNT_COLUMNS)
    occurrence = row_number().over(
        Window.partitionBy("statement_id", *content_cols).orderBy("line_no")
    )
    return lines.withColumn(
        "line_id",
        sha2(to_json(struct(*content_cols, occurrence.alias("occurrence"))), 256),
    )


def build_deduplicated_ledger(lines: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Deduplicate ``parse_lines_with_ids`` output into categorised credits and debits, keeping the earliest upload."""
    order_cols = ("uploaded_at", "statement_id")
    earliest = F.min(
        struct(*order_cols, *lines.drop("line_id", *order_cols).columns)
    ).alias("line")
    deduplicated = (
        lines.groupBy("line_id")
        .agg(earliest, count("*").alias("uploads"))
        .select("line_id", "uploads", "line.*")
    )
    ledger = (
        categorize_by_keyword(deduplicated, taxonomy)
        .select("*", _unpivot_credit_debit())
        .where(col("amount") > 0)
    )
    date_cols = ("txn_date", month_index("txn_date").alias("month_index"))
    id_cols = ("line_id", "user_id", "statement_id", "line_no", "txn_type")
    return ledger.select(
        *id_cols, *date_cols, "description", "category", "amount", "uploads"
    )


def to_ledger_rows(transactions: DataFrame) -> DataFrame:
    """Unpivot dated, categorised transactions into ledger rows: deposits become credits and withdrawals debits."""
    ledger = transactions.select(
        "statement_id",
        month_index("txn_date").alias("month_no"),
        "category",
        _unpivot_credit_debit(),
    )
    return ledger.where(when(col("month_no").isNotNull(), col("amount") > 0))


def build_statement_features(
    statements: DataFrame, profiles: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Return each statement with its uploader's profile, its ``months`` count and its behaviour features."""
    keys = ["statement_id"]
    ledger = to_ledger_rows(
        categorize_by_keyword(parse_transactions(statements), taxonomy)
    )
    features = behavior.activity_features(
        behavior.monthly_activity(ledger, keys), None, keys
    )
    uploads = statements.select("statement_id", "user_id", "uploaded_at")
    with_profile = skew_aware_join(
        uploads, profiles.select(*PROFILE_COLUMNS), "user_id", "left"
    )
    return attach_features(with_profile, features, keys=keys)


def build_timeseries_features(statements: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Compute time-series features per statement, treating its transactions as a standalone ledger.

    A matched merchant uses its ledger category if it has one. Missing numeric values are filled with 0.
    """
    resolved_category = when(
        col("statement_category").isNotNull(),
        coalesce("category", "statement_category"),
    )
    categorized = categorize_by_keyword(
        parse_transactions(statements),
        taxonomy.withColumn("statement_category", resolved_category),
    )
    non_ledger_categories = [
        category
        for category in STATEMENT_CATEGORIES
        if category not in LEDGER_CATEGORIES
    ]
    ledger = to_ledger_rows(categorized).replace(
        non_ledger_categories, LEDGER_CATEGORIES[-1], "category"
    )
    panel = monthly_panel(ledger.withColumnRenamed("statement_id", "user_id"))
    features = timeseries.per_user(
        panel, timeseries.build_all_aggregates()
    ).withColumnRenamed("user_id", "statement_id")
    return attach_features(
        statements.select("statement_id", "user_id"), features, keys=["statement_id"]
    )
