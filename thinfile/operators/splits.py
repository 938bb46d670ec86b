"""Exact-size random splits and samples that depend only on the seed and the row keys, which must be unique.

Each row's key is hashed, and the rows with the lowest hashes are selected. The hash threshold is found with histograms
that resolve ten more bits per pass: two or three passes for a million rows, and four for ten billion. The table itself
is never sorted or shuffled, but each pass scans the key column, so it should be materialized or cheap to compute.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Callable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, when

from thinfile.errors import InvalidInputError
from thinfile.functions.draws import SEED, random_bits
from thinfile.operators.labels import LABEL
from thinfile.session import collect_bounded

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
DEFAULT_TEST_FRACTION = 0.2
UNLABELLED_TEST_FRACTION = 0.25

BITS_PER_PASS = 10
MAX_HISTOGRAM_ROWS = 100 * 2**BITS_PER_PASS


def validate_fraction(share: float) -> Fraction:
    """Check that ``share`` is strictly between 0 and 1 and return it as an exact fraction."""
    if not 0 < share < 1:
        raise InvalidInputError(f"The test share must lie between 0 and 1, not {share}")
    return Fraction(str(share))


def _collect_histograms(
    hashes: DataFrame, bucket: Column
) -> dict[object, list[tuple[int, int]]]:
    """Collect the (bucket, row count) pairs of each stratum in ascending bucket order."""
    counts = hashes.groupBy("stratum", bucket).count()
    histograms = defaultdict(list)
    for stratum, bucket_id, count in sorted(
        collect_bounded(counts, MAX_HISTOGRAM_ROWS, "buckets; use fewer classes")
    ):
        histograms[stratum].append((bucket_id, count))
    return histograms


def _find_stratum_thresholds(
    hashes: DataFrame, sample_size_fn: Callable[[int], int]
) -> dict[object, int]:
    """Find a threshold per stratum such that exactly ``sample_size_fn(size)`` of its hashes are at or below it."""
    remaining, thresholds = {}, {}
    for shift in (*range(64 - BITS_PER_PASS, 0, -BITS_PER_PASS), 0):
        bucket = shiftright("draw", shift)
        boundary_filters = []
        for stratum, histogram in _collect_histograms(hashes, bucket).items():
            if not remaining.setdefault(
                stratum, sample_size_fn(sum(count for _, count in histogram))
            ):
                continue
            for bucket_id, count in histogram:
                if count >= remaining[stratum]:
                    break
                remaining[stratum] -= count
            thresholds[stratum] = ((bucket_id + 1) << shift) - 1
            if count > remaining[stratum]:
                boundary_filters.append(
                    (col("stratum") == stratum) & (bucket == bucket_id)
                )
        if not boundary_filters:
            break
        hashes = hashes.where(reduce(operator.or_, boundary_filters))
    return thresholds


def _build_sample_condition(
    df: DataFrame,
    row_hash: Column,
    sample_size_fn: Callable[[int], int],
    label: str | None = None,
) -> Column:
    """Build a predicate matching the ``sample_size_fn(size)`` rows with the lowest hashes, overall or per class."""
    stratum = col(label) if label else lit(0)
    thresholds = _find_stratum_thresholds(
        df.select(stratum.alias("stratum"), row_hash.alias("draw")).dropna(),
        sample_size_fn,
    )
    return reduce(
        operator.or_,
        (
            stratum.isin(key) & (row_hash <= threshold)
            for key, threshold in thresholds.items()
        ),
        lit(False),
    )


def stratified_split(
    df: DataFrame,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    *,
    label: str = LABEL,
    held_out: str = TEST,
    key: str = "user_id",
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, holding out ``test_fraction`` of each class to the nearest row. Unlabelled rows are 'train'."""
    fraction = validate_fraction(test_fraction)
    row_hash = random_bits(key, f"stratified {held_out}", seed)
    is_held_out = _build_sample_condition(
        df, row_hash, lambda size: math.floor(size * fraction + Fraction(1, 2)), label
    )
    return df.withColumn("split", when(is_held_out, held_out).otherwise(TRAIN))


def random_split(
    df: DataFrame, test_fraction: float, *, key: str = "user_id", seed: int = SEED
) -> DataFrame:
    """Add ``split``, holding out ``test_fraction`` of all rows, rounded up."""
    fraction = validate_fraction(test_fraction)
    is_held_out = _build_sample_condition(
        df, random_bits(key, "split", seed), lambda size: math.ceil(size * fraction)
    )
    return df.withColumn("split", when(is_held_out, TEST).otherwise(TRAIN))


def exact_sample(
    df: DataFrame, num_rows: int, *, key: str = "user_id", seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of ``num_rows`` rows without replacement, or all rows if there are fewer."""
    if num_rows < 1:
        raise InvalidInputError(f"A sample needs at least one row, not {num_rows}")
    return df.where(
        _build_sample_condition(
            df, random_bits(key, "sample", seed), lambda size: min(size, num_rows)
        )
    )


def filter_by_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows assigned to the given split."""
    return df.where(col("split") == split)
