"""Structured Streaming file source for inbox directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from thinfile.errors import MissingInputError
from thinfile.sources import filesystem as fs

FILES_PER_BATCH = 1_000


def read_inbox_stream(
    spark: SparkSession,
    inbox_dir: str,
    schema: StructType,
    max_files_per_trigger: int,
    fmt: str = "parquet",
) -> DataFrame:
    """Stream rows from files arriving in ``inbox_dir``. Files must be fully written before they appear there."""
    if not fs.is_folder(spark, inbox_dir):
        raise MissingInputError(f"There is no inbox folder {inbox_dir}")
    return (
        spark.readStream.schema(schema)
        .format(fmt)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(str(inbox_dir))
    )
