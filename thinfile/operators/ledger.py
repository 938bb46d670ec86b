"""Categorization, filtering and aggregation of the payment ledger.

All totals use map-side partial aggregation, so skew is not a problem: a trader with a third of all rows shuffles one
row per month and task, like any other user.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    format_string,
    lit,
    raise_error,
    sort_array,
    when,
)

from thinfile.functions.dates import parse_ledger_date, month_index
from thinfile.functions.money import (
    TAX_SLABS,
    paise,
    progressive_tax,
    paise_to_rupees,
    sum_paise,
    sum_rupees,
)
from thinfile.functions.numeric import named, total
from thinfile.operators.joins import MAX_INLINE_ROWS, broadcast_or_salted_join
from thinfile.schemas import LEDGER_CATEGORIES

CREDIT, DEBIT = "CREDIT", "DEBIT"
TAX_PAYMENT = "Income Tax Payment"
MONTHS_PER_YEAR = 12
LATE_AFTER_DAYS = 3


def is_credit() -> Column:
    """Match credit transactions. Other spellings and reversals count as neither credits nor debits."""
    return col("txn_type") == CREDIT


def is_debit() -> Column:
    """Match debit transactions."""
    return col("txn_type") == DEBIT


def in_category(category: str) -> Column:
    """Match a category regardless of transaction type, so a refund counts towards its merchant's category."""
    return col("category") == category


def with_paise(ledger: DataFrame) -> DataFrame:
    """Add the ``paise`` column that ``sum_paise`` and ``sum_rupees`` aggregate."""
    return ledger.withColumn("paise", paise("amount"))


def with_day(ledger: DataFrame) -> DataFrame:
    """Add ``txn_day`` and its ``month_index``; both are null if the date cannot be parsed."""
    return ledger.withColumn("txn_day", parse_ledger_date("txn_date")).withColumn(
        "month_index", month_index("txn_day")
    )


def categorize(
    ledger: DataFrame,
    taxonomy: DataFrame,
    default: str = LEDGER_CATEGORIES[-1],
    max_inline_rows: int = MAX_INLINE_ROWS,
) -> DataFrame:
    """Add ``category`` by looking up each exact description in the taxonomy.

    A small taxonomy is inlined as a CASE expression, which is cheaper per row than even a broadcast join on strings.
    """
    lookup_df = taxonomy.select("description", "category").dropna()
    head = lookup_df.take(max_inline_rows + 1)
    if len(head) > max_inline_rows:
        joined_df = broadcast_or_salted_join(ledger, lookup_df, "description").fillna(
            default, ["category"]
        )
        return joined_df.select(*ledger.columns, "category")
    description = col("description")
    category = when(lit(False), default)
    for name in sorted({row.category for row in head}):
        category = category.when(
            description.isin([row.description for row in head if row.category == name]),
            name,
        )
    return ledger.withColumn("category", category.otherwise(default))


def filter_transactions(
    ledger: DataFrame,
    *,
    txn_type: str | None = None,
    descriptions: DataFrame | None = None,
    above: float | None = None,
    exclude_leave: bool = False,
) -> DataFrame:
    """Keep the rows that match all given filters. A null in a filtered column never matches."""
    if txn_type is not None:
        ledger = ledger.where(col("txn_type") == txn_type)
    if above is not None:
        ledger = ledger.where(col("amount") > above)
    if exclude_leave:
        ledger = ledger.where(col("on_maternity_leave") == 0)
    if descriptions is not None:
        ledger = broadcast_or_salted_join(
            ledger, descriptions.select("description"), "description", "left_semi"
        )
    return ledger


def cohort_transactions(
    ledger: DataFrame, profiles: DataFrame, cohort_filter: Column | str
) -> DataFrame:
    """Return the transactions of users whose profile matches ``cohort_filter``."""
    return broadcast_or_salted_join(
        ledger, profiles.where(cohort_filter).select("user_id"), "user_id", "left_semi"
    )


def observed_months(df: DataFrame) -> Column:
    """Return a scalar subquery for the table's distinct months, as an array in ascending order."""
    return (
        df.select("month_no")
        .distinct()
        .agg(sort_array(collect_list("month_no")))
        .scalar()
    )


def month_count(df: DataFrame) -> Column:
    """Return a scalar subquery that counts the table's distinct months. It scans only ``month_no``."""
    return df.agg(count_distinct("month_no")).scalar()


def monthly_panel(
    categorized_df: DataFrame, categories: Sequence[str] = LEDGER_CATEGORIES
) -> DataFrame:
    """Aggregate ``n_rows`` and category totals for each user and month that has transactions."""
    totals = {category: sum_rupees(in_category(category)) for category in categories}
    return (
        with_paise(categorized_df)
        .groupBy("user_id", "month_no")
        .agg(count("*").alias("n_rows"), *named(totals))
    )


def monthly_panel_paise(categorized_df: DataFrame) -> DataFrame:
    """Like ``monthly_panel``, but with paise totals such as ``food_paise``, which sum exactly across batches."""
    totals = {
        f"{category}_paise": sum_paise(in_category(category))
        for category in LEDGER_CATEGORIES
    }
    return (
        with_paise(categorized_df)
        .groupBy("user_id", "month_no")
        .agg(count("*").alias("n_rows"), *named(totals))
    )


def income_by_month(
    ledger: DataFrame, months: int = MONTHS_PER_YEAR, gaps_as_zero: bool = False
) -> DataFrame:
    """Pivot positive credits into one row per earner and one column per month, and count the months with income.

    Income outside months 1 to ``months`` fails the job.
    """
    error_message = format_string(
        f"There is pay in month %s, outside the months 1 to {months}", "month_no"
    )
    month_no = when(col("month_no").between(1, months), col("month_no")).otherwise(
        raise_error(error_message)
    )
    credits_df = with_paise(
        filter_transactions(ledger, txn_type=CREDIT, above=0)
    ).withColumn("month_no", month_no)
    sums = {
        f"month_{n}": paise_to_rupees(F.sum(when(col("month_no") == n, col("paise"))))
        for n in range(1, months + 1)
    }
    pivoted_df = credits_df.groupBy("user_id").agg(*named(sums))
    pivoted_df = pivoted_df.withColumn(
        "paid_months", total(col(name).isNotNull().cast("int") for name in sums)
    )
    return pivoted_df.fillna(0.0, list(sums)) if gaps_as_zero else pivoted_df


def tax_liability(
    ledger: DataFrame, slabs: Sequence[tuple[int, float]] = TAX_SLABS
) -> DataFrame:
    """Compute each user's total credits, tax due and tax paid. ``tax_due`` is null until the ledger covers a year."""
    totals_df = (
        with_paise(ledger)
        .groupBy("user_id")
        .agg(
            sum_rupees(is_credit()).alias("annual_income"),
            sum_rupees(is_debit() & (col("description") == TAX_PAYMENT)).alias(
                "tax_paid"
            ),
        )
    )
    tax_due = when(
        month_count(ledger) >= MONTHS_PER_YEAR, progressive_tax("annual_income", slabs)
    )
    return totals_df.select(
        "user_id", "annual_income", tax_due.alias("tax_due"), "tax_paid"
    )


def daily_cashflow(
    dated_df: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Aggregate row counts, credits, debits and late arrivals per user and ``txn_day``.

    Amounts are in paise, so totals sum exactly across batches.
    """
    is_late = datediff(col("received_at").cast("date"), "txn_day") > late_after_days
    return (
        with_paise(dated_df)
        .groupBy("user_id", "txn_day")
        .agg(
            count("*").alias("n_rows"),
            sum_paise(is_credit()).alias("credit_paise"),
            sum_paise(is_debit()).alias("debit_paise"),
            count_if(is_late).alias("late_rows"),
        )
    )
