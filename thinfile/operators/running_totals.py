"""Running totals that store a borrower's full history in one row, which a streaming aggregation can keep up to date.

Features need each borrower's monthly income. With one row per borrower instead of one per month, a new transaction
emits that borrower's complete state and no other borrower's.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    col,
    explode_outer,
    get,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    when,
    zeroifnull,
)

from thinfile.errors import InvalidInputError
from thinfile.functions.numeric import named, total
from thinfile.operators.behavior import features_from_sums
from thinfile.operators.ledger import in_category, is_credit, is_debit, with_paise
from thinfile.session import collect_bounded

HISTORY_MONTHS = 60
MAX_CALENDAR_MONTHS = 10_000

_FLAGS_PER_WORD = 64


@dataclass(frozen=True)
class RunningTotalsLayout:
    """Layout of a running totals row: a ring buffer of ``months`` slots, indexed by month number modulo ``months``.

    A borrower's transactions can therefore span up to that many months, start in any month and arrive in any order.
    """

    months: int = HISTORY_MONTHS

    def __post_init__(self) -> None:
        if self.months < 1:
            raise InvalidInputError(
                f"A history needs at least one month, not {self.months}"
            )

    def _flag_columns(self, prefix: str) -> list[str]:
        return [
            f"{prefix}_{word_index}"
            for word_index in range(-(-self.months // _FLAGS_PER_WORD))
        ]

    def _flag_of(self, month: Column) -> tuple[Column, Column]:
        """Return the index of the bitmask column that holds ``month``, and its bit position in that column."""
        slot = pmod(month, self.months)
        return (slot / _FLAGS_PER_WORD).cast("int"), slot % _FLAGS_PER_WORD

    def per_user(self, categorized_df: DataFrame) -> DataFrame:
        """Aggregate a batch or stream per user. With partial aggregation, a hot user shuffles only one row per task."""
        word_index, bit_index = self._flag_of(col("month_no"))
        slot_columns = {
            "pay_slot": when(is_credit(), pmod("month_no", self.months)),
            "word": word_index,
            "flag": call_function("shiftleft", lit(1).cast("long"), bit_index),
        }
        sum_conditions = {
            "debits": is_debit(),
            "food": in_category("food"),
            "ott": in_category("ott"),
        }
        sum_conditions |= {
            f"pay_{slot}": col("pay_slot") == slot for slot in range(self.months)
        }
        flag_conditions = {
            "seen": lit(True),
            "loan": in_category("loan_emi"),
            "bnpl": in_category("bnpl_emi"),
        }
        aggregations = {
            "first_month": F.min("month_no"),
            "last_month": F.max("month_no"),
        }
        aggregations |= {
            name: F.sum(when(condition, col("paise")))
            for name, condition in sum_conditions.items()
        }
        for name, condition in flag_conditions.items():
            for index, flag_col in enumerate(self._flag_columns(name)):
                aggregations[flag_col] = bit_or(
                    when(condition & (col("word") == index), col("flag"))
                )
        return (
            with_paise(categorized_df)
            .withColumns(slot_columns)
            .groupBy("user_id")
            .agg(*named(aggregations))
        )

    def calendar(self, totals_df: DataFrame) -> set[int]:
        """Return the months in which any user has a transaction. Raise if a history overflows the ring buffer."""
        first_month = col("first_month")
        last_month = col("last_month")
        histories_df = totals_df.select(
            first_month, last_month, array(*self._flag_columns("seen")).alias("seen")
        ).distinct()
        month_range = when(
            last_month - first_month < self.months, sequence(first_month, last_month)
        )
        word_index, bit_index = self._flag_of(col("month"))
        is_seen = bit_get(get("seen", word_index), bit_index) == 1
        months_df = histories_df.withColumn("month", explode_outer(month_range)).where(
            isnull("month") | is_seen
        )
        active_months = {
            row.month
            for row in collect_bounded(
                months_df.select("month").distinct(), MAX_CALENDAR_MONTHS, "months"
            )
        }
        if None in active_months:
            raise InvalidInputError(
                f"A borrower's rows span more than {self.months} months; allow a longer history"
            )
        return active_months

    def features(self, totals_df: DataFrame, num_months: int) -> DataFrame:
        """Compute each user's behavior features, where ``num_months`` is the number of months in the whole ledger."""
        monthly_income = array_compact(
            array(*(f"pay_{slot}" for slot in range(self.months)))
        )

        def count_set_bits(prefix: str) -> Column:
            return total(
                bit_count(zeroifnull(flag_col))
                for flag_col in self._flag_columns(prefix)
            )

        sums = {
            "months": lit(num_months),
            "credits": aggregate("pay", lit(0.0), lambda acc, amount: acc + amount),
            "squared_credits": aggregate(
                "pay", lit(0.0), lambda acc, amount: acc + amount * amount
            ),
            "paid_months": size(F.filter("pay", lambda amount: amount > 0)),
            **{name: zeroifnull(name) for name in ("debits", "food", "ott")},
            "loan_months": count_set_bits("loan"),
            "bnpl_months": count_set_bits("bnpl"),
        }
        return features_from_sums(
            totals_df.withColumn("pay", monthly_income).select("user_id", *named(sums))
        )
