"""Load score weights from JSON files."""

import math
from dataclasses import fields
from typing import TypeVar

from pyspark.sql import SparkSession

from thinfile.errors import InvalidInputError
from thinfile.sources.filesystem import read_json

W = TypeVar("W")


def _is_number(value: object) -> bool:
    return (
        isinstance(value, int | float)
        and not isinstance(value, bool)
        and math.isfinite(value)
    )


def load_weights(spark: SparkSession, path: str | None, weights_cls: type[W]) -> W:
    """Load a ``weights_cls`` dataclass from JSON with a number for every field, or its defaults if ``path`` is None."""
    if path is None:
        return weights_cls()
    raw_weights = read_json(spark, path)
    if not isinstance(raw_weights, dict):
        raise InvalidInputError(f"{path} must hold one JSON object of weights")
    field_names = [field.name for field in fields(weights_cls)]
    if invalid_fields := [
        name for name in field_names if not _is_number(raw_weights.get(name))
    ]:
        raise InvalidInputError(
            f"{path} gives no finite number for {', '.join(invalid_fields)}"
        )
    return weights_cls(**{name: float(raw_weights[name]) for name in field_names})
