"""Column expressions that convert a probability of default into a decision."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from thinfile.functions.numeric import column

HIGH_RISK = "High Risk"
LOW_RISK = "Low Risk"
DECISION_THRESHOLD = 0.5


def predicted_class(
    probability: Column | str, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1 if the probability is strictly above the threshold, else 0; null for null input."""
    return (column(probability) > threshold).cast("int")


def classify_risk(
    probability: Column | str, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 'High Risk' if the probability is strictly above the threshold, else 'Low Risk'; null for null input."""
    probability = column(probability)
    return when(probability > threshold, HIGH_RISK).when(
        probability.isNotNull(), LOW_RISK
    )


def format_four_decimals(value: Column | str) -> Column:
    """Format a number to four decimal places for responses, e.g. '0.0310'."""
    return column(value).try_cast("decimal(18,4)").cast("string")
