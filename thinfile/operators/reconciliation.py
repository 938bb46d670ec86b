"""Reconciliation of statement amounts against the running balance, to detect missing, duplicated or altered lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    last,
    when,
    zeroifnull,
)

from thinfile.functions.money import PAISE_PER_RUPEE, paise, paise_to_rupees
from thinfile.functions.numeric import named
from thinfile.operators.ranking import exclusive_running_sum

BALANCED = "balanced"

# Balance differences of up to this many rupees are treated as rounding error.
BALANCE_TOLERANCE = 0.005


def with_balance_checks(transactions: DataFrame) -> DataFrame:
    """Add ``expected_balance`` and ``is_break``, set for each entry with a reported balance except the first.

    Entries without a balance count towards the next check. No window partition is larger than one statement.
    """
    reported_balance = paise("balance")
    net_amount = zeroifnull(paise("deposit")) - zeroifnull(paise("withdrawal"))
    preceding_window = (
        Window.partitionBy("statement_id")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segment_id = exclusive_running_sum(
        isnotnull("balance").cast("int"), ["statement_id"], "line_no"
    )
    opening_balance = last(reported_balance, ignorenulls=True).over(preceding_window)
    entries_df = transactions.withColumns(
        {"_opening": opening_balance, "_stretch": segment_id}
    )
    segment_total = F.sum(net_amount).over(
        Window.partitionBy("statement_id", "_stretch")
    )
    entries_df = entries_df.withColumn(
        "_expected", when(isnotnull("balance"), col("_opening") + segment_total)
    )
    is_break = (
        F.abs(reported_balance - col("_expected")) > BALANCE_TOLERANCE * PAISE_PER_RUPEE
    )
    check_columns = {
        "expected_balance": paise_to_rupees("_expected"),
        "is_break": is_break,
    }
    return entries_df.select(*transactions.columns, *named(check_columns))


def verdicts(statements: DataFrame, checked_df: DataFrame) -> DataFrame:
    """Summarize ``with_balance_checks`` results for every statement: counts, unexplained amount and ``status``.

    The status is the first that applies of 'unreadable', 'unchecked' (no balance checks), 'broken' and 'balanced'.
    """
    discrepancy = when(
        col("is_break"), F.abs(paise("balance") - paise("expected_balance"))
    )
    counts = {
        "entries": F.count("*"),
        "checks": F.count("is_break"),
        "breaks": count_if("is_break"),
    }
    aggregations = {
        **{name: count.cast("int") for name, count in counts.items()},
        "first_break_line": F.min(when(col("is_break"), col("line_no"))),
        "unexplained_amount": paise_to_rupees(F.sum(discrepancy)),
    }
    uploads_df = statements.select(
        "statement_id", "user_id", isnull("pages").alias("is_unreadable")
    )
    joined_df = uploads_df.join(
        checked_df.groupBy("statement_id").agg(*named(aggregations)),
        "statement_id",
        "left",
    )
    status = when(col("is_unreadable"), "unreadable").when(
        col("checks") == 0, "unchecked"
    )
    status = status.when(col("breaks") > 0, "broken").otherwise(BALANCED)
    return (
        joined_df.fillna(0, [*counts, "unexplained_amount"])
        .withColumn("status", status)
        .drop("is_unreadable")
    )
