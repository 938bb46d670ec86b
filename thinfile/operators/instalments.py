"""Monthly features from borrowers' loan instalment histories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, least, lit, stddev_pop, when

from thinfile.functions.numeric import named, ratio_or_zero, total
from thinfile.schemas import LEDGER_CATEGORIES


def build_instalment_features(panel_df: DataFrame) -> DataFrame:
    """Build one row per user and month with a loan instalment, containing the ``missed_next`` label and features.

    Features use only that month and earlier months. A month without ledger rows counts as a missed instalment.
    """
    month = col("month_no")
    has_payment = col("loan_emi") > 0
    income = col("income")
    user_window = Window.partitionBy("user_id").orderBy("month_no")
    cumulative_window = user_window.rangeBetween(Window.unboundedPreceding, 0)
    recent_window = user_window.rangeBetween(-2, 0)
    months_on_loan = month - F.min(when(has_payment, month)).over(cumulative_window) + 1
    spending = total(category for category in LEDGER_CATEGORIES if category != "income")
    columns = {
        "missed_next": (
            count_if(has_payment).over(user_window.rangeBetween(1, 1)) == 0
        ).cast("int"),
        "past_miss_rate": (
            months_on_loan - count_if(has_payment).over(cumulative_window)
        )
        / months_on_loan,
        "recent_miss_rate": 1
        - count_if(has_payment).over(recent_window) / least(months_on_loan, lit(3)),
        "months_on_loan": months_on_loan,
        "income_against_usual": ratio_or_zero(
            income, avg(income).over(cumulative_window)
        ),
        "income_variation": ratio_or_zero(
            stddev_pop(income).over(cumulative_window),
            avg(income).over(cumulative_window),
        ),
        "unpaid_month_share": avg((income == 0).cast("int")).over(cumulative_window),
        "instalment_burden": ratio_or_zero(
            "loan_emi", avg(income).over(cumulative_window)
        ),
        "spending_share": ratio_or_zero(spending, income),
        "usual_spending_share": ratio_or_zero(
            F.sum(spending).over(cumulative_window),
            F.sum(income).over(cumulative_window),
        ),
        "bnpl_month_share": avg((col("bnpl_emi") > 0).cast("int")).over(
            cumulative_window
        ),
        "utility_month_share": avg((col("utility") > 0).cast("int")).over(
            cumulative_window
        ),
    }
    return panel_df.select("user_id", month, "loan_emi", *named(columns)).where(
        has_payment
    )
