"""Read and write Parquet, CSV and JSON Lines files, and conform them to a declared schema."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from thinfile.errors import InvalidInputError, MissingInputError
from thinfile.schemas import LEGACY_COLUMN_NAMES, OPTIONAL_COLUMNS
from thinfile.sources import filesystem as fs

# Maps file extensions to format names.
FORMAT_BY_EXTENSION = {
    "parquet": "parquet",
    "csv": "csv",
    "json": "json",
    "jsonl": "json",
    "db": "sqlite",
}

# RFC 4180 with a header. Whitespace is preserved, null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

WRITE_OPTIONS = {
    "csv": {**_CSV_OPTIONS, **_MICROSECOND_TIMESTAMP_OPTIONS},
    "json": _MICROSECOND_TIMESTAMP_OPTIONS,
}

# An empty field is always read as null. A sentinel ``nullValue`` stops Spark from also reading "" as null.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\0null\0", "enforceSchema": "false"}

# CSV files up to this size are not worth splitting, or scanning to check whether they are splittable.
SMALL_CSV_BYTES = 1 << 24

# Maximum number of large multiline files tracked by path to separate them from splittable files.
MAX_UNSPLIT_FILES = 10_000

# Number of leading lines per task checked for multiline records before any file is scanned in full.
HEAD_LINES = 20_000


def infer_format(file_name: str) -> str | None:
    """Infer the format from a file name such as ``ledger.csv.gz``, or return None if it is unknown."""
    extensions = file_name.lower().split(".")[1:]
    return next(
        (
            FORMAT_BY_EXTENSION[ext]
            for ext in reversed(extensions[-2:])
            if ext in FORMAT_BY_EXTENSION
        ),
        None,
    )


def _find_multiline_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """Return the paths of large CSV files that need multiline parsing, plus "" if any small file needs it.

    A record that continues on the next line leaves a quote open, so its line has an odd quote count. Whitespace-only
    lines also count, because Spark's line-based reader would skip those records.

    Small files are treated as one group, so their scan stops at the first match. Large files are classified
    individually, and only those with no match in a task's first lines are scanned in full.
    """
    line = col("value")
    metadata = col("_metadata")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    needs_multiline = (quote_count % 2 == 1) | (
        (line < "!") & line.rlike(r"\A[\x00-\x20]+\z")
    )
    lines_df = spark.read.text(paths)
    file_path = metadata["file_path"]
    is_large = metadata["file_size"] > SMALL_CSV_BYTES
    # ``limit(1).collect()`` starts with one task and adds more only until it finds a row; ``isEmpty`` would run them all.
    multiline_files = (
        [""]
        if lines_df.where(~is_large & needs_multiline).select().limit(1).collect()
        else []
    )
    large_df = lines_df.where(is_large)
    observation = Observation()
    if not large_df.rdd.getNumPartitions():
        return multiline_files
    # Spark applies a local limit in each task first, so the observation covers the first lines of every task.
    sample_df = large_df.select(when(needs_multiline, file_path).alias("name")).observe(
        observation, collect_set("name").alias("names")
    )
    multiline_files += (
        observation.get["names"] if sample_df.limit(HEAD_LINES).count() else []
    )
    if len(multiline_files) > MAX_UNSPLIT_FILES or _covers_all_input_files(
        multiline_files, lines_df
    ):
        return multiline_files
    remaining_df = (
        large_df.where(~file_path.isin(multiline_files) & needs_multiline)
        .select(file_path)
        .distinct()
    )
    return multiline_files + [
        row[0] for row in remaining_df.take(MAX_UNSPLIT_FILES + 1)
    ]


def _covers_all_input_files(file_paths: list[str], df: DataFrame) -> bool:
    return bool(file_paths) and len(file_paths) == len(df.inputFiles())


def _load_csv(
    spark: SparkSession,
    paths: list[str],
    schema: StructType | None,
    multiline: bool | None = None,
    **options: object,
) -> DataFrame:
    """Read CSV files, splitting large ones across tasks unless they have multiline records, which Spark cannot split.

    A parallel scan detects the multiline files, unless ``multiline`` sets the mode explicitly for all files.
    """

    def load(use_multiline: bool, schema: StructType | None) -> DataFrame:
        reader = spark.read.options(
            **_CSV_READ_OPTIONS, **options, multiLine=use_multiline
        )
        return (reader.schema(schema) if schema else reader).csv(paths)

    if multiline is not None:
        return load(multiline, schema)
    if sum(fs.size(spark, path) for path in paths) <= SMALL_CSV_BYTES:
        return load(True, schema)
    multiline_files = _find_multiline_files(spark, paths)
    df = load(bool(multiline_files), schema)
    if not 0 < len(multiline_files) <= MAX_UNSPLIT_FILES or _covers_all_input_files(
        multiline_files, df
    ):
        return df
    # Spark pushes ``_metadata`` filters down to the file listing, so each reader opens only its own files.
    metadata = col("_metadata")
    is_splittable = (metadata["file_size"] > SMALL_CSV_BYTES) & ~metadata[
        "file_path"
    ].isin(list(filter(None, multiline_files)))
    return df.where(~is_splittable).union(load(False, df.schema).where(is_splittable))


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    fmt: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Read files with an exact schema, or let Spark infer it if none is given."""
    if fmt == "csv":
        return _load_csv(spark, list(paths), schema)
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema else reader).load(list(paths))


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool | None = None
) -> DataFrame:
    """Read CSV files whose header must match ``schema``, failing on malformed rows.

    ``multiline`` specifies whether fields may contain line breaks; setting it skips the detection scan.
    """
    if not fs.exists(spark, path):
        raise MissingInputError(f"There are no CSV files at {path}")
    return _load_csv(spark, [str(path)], schema, multiline, mode="FAILFAST")


def read_external(
    spark: SparkSession, path: str, fmt: str, schema: StructType | None
) -> DataFrame:
    """Read files from an external system, whose columns may differ from ``schema`` in order and number."""
    if fmt == "csv" and schema is None:
        return _load_csv(spark, [path], None, inferSchema=True)
    # CSV columns are matched by header name later, and Parquet files embed their own schema.
    return read_files(spark, [path], fmt, schema if fmt == "json" else None)


def write_files(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to a new directory, failing if ``path`` already exists."""
    writer = (
        df.write.format(fmt).options(**WRITE_OPTIONS.get(fmt, {})).mode("errorifexists")
    )
    writer.partitionBy(*partition_by).save(path)


def _cast_column(name: str, source_type: DataType, wanted: DataType) -> Column:
    value = col(name)
    if isinstance(source_type, StringType) and not isinstance(wanted, StringType):
        value = nullif(value, lit(""))
        if isinstance(wanted, IntegralType):
            # DataFrame libraries export an integer as 3.0 when its column contains nulls.
            value = regexp_replace(value, r"\.0+\z", "")
    return value.cast(wanted)


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    dataset_name: str,
    optional: Collection[str] = OPTIONAL_COLUMNS,
) -> DataFrame:
    """Select and cast the declared columns by name. A missing column raises an error unless it is ``optional``."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    source_types = {field.name: field.dataType for field in df.schema}
    source_names = {
        name: name if name in source_types else LEGACY_COLUMN_NAMES.get(name)
        for name in schema.names
    }
    missing = [
        name for name, source in source_names.items() if source not in source_types
    ]
    if missing_required := [name for name in missing if name not in optional]:
        raise InvalidInputError(
            f"{dataset_name} lacks the columns {', '.join(missing_required)}"
        )
    return df.select(
        *(
            (
                lit(None).cast(field.dataType).alias(field.name)
                if field.name in missing
                else _cast_column(
                    source_names[field.name],
                    source_types[source_names[field.name]],
                    field.dataType,
                ).alias(field.name)
            )
            for field in schema
        )
    )
