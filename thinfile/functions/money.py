"""Order-independent monetary sums and progressive income tax.

Amounts are summed as integer paise. Integer addition is exact in a double up to 2**53, so totals do not depend
on how rows are partitioned or batched, and rounding error never pushes one across a band boundary. Decimals
would give the same totals at several times the cost per row.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, greatest, least, lit, rint, when

from thinfile.functions.numeric import column, total

PAISE_PER_RUPEE = 100.0

# Income tax slabs as (lower bound of annual income in rupees, marginal rate).
TAX_SLABS = (
    (0, 0.0),
    (300_000, 0.05),
    (600_000, 0.10),
    (900_000, 0.15),
    (1_200_000, 0.20),
    (1_500_000, 0.30),
)


def paise(amount: Column | str) -> Column:
    """Convert rupees to paise: a whole number if the amount has at most two decimal places, otherwise unrounded."""
    amount = column(amount)
    scaled = amount * PAISE_PER_RUPEE
    rounded = rint(scaled)
    return when(rounded / PAISE_PER_RUPEE == amount, rounded).otherwise(scaled)


def paise_to_rupees(amount_in_paise: Column | str) -> Column:
    """Convert paise to rupees; the inverse of ``paise``."""
    return column(amount_in_paise) / PAISE_PER_RUPEE


def sum_paise(condition: Column, amount_in_paise: Column | str = "paise") -> Column:
    """Sum the paise of the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, column(amount_in_paise))), lit(0.0))


def sum_rupees(condition: Column, amount_in_paise: Column | str = "paise") -> Column:
    """Aggregate with ``sum_paise``, then convert the total to rupees."""
    return paise_to_rupees(sum_paise(condition, amount_in_paise))


def progressive_tax(
    income: Column | str, slabs: Sequence[tuple[int, float]] = TAX_SLABS
) -> Column:
    """Compute tax on an annual income using decimal arithmetic, rounded half to even to the nearest paisa."""
    decimal_income = column(income).cast("decimal(24,2)")
    upper_bounds = [lower_bound for lower_bound, _ in slabs[1:]] + [None]
    slab_taxes = []
    for (lower_bound, rate), upper_bound in zip(slabs, upper_bounds):
        capped_income = (
            decimal_income
            if upper_bound is None
            else least(decimal_income, lit(upper_bound))
        )
        slab_taxes.append(
            greatest(capped_income - lower_bound, lit(0)) * lit(Decimal(str(rate)))
        )
    return when(decimal_income.isNotNull(), bround(total(slab_taxes), 2).cast("double"))
