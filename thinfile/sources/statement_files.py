"""Reader for uploaded statement files. An unreadable file produces an error row instead of failing the job."""

import importlib.util
import io
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    regexp_extract,
    split,
    struct,
    try_validate_utf8,
    when,
    xxhash64,
)

from thinfile.sources.folders import read_folder

PageExtractor = Callable[[bytes], Sequence[str | None]]

PAGE_BREAK = "\f"


def make_pdf_extractor() -> PageExtractor:
    """Create a page extractor for PDF files. Requires the optional pypdf package on every executor."""
    if importlib.util.find_spec("pypdf") is None:
        raise ModuleNotFoundError(
            "Reading PDF files needs pypdf; install it or pass a page extractor of your own"
        )

    def extract_pdf_pages(content: bytes) -> list[str]:
        from pypdf import PdfReader

        return [page.extract_text() for page in PdfReader(io.BytesIO(content)).pages]

    return extract_pdf_pages


def _decode_text_pages(content: Column) -> Column:
    text = try_validate_utf8(content.cast("string"))
    return struct(
        split(text, PAGE_BREAK).alias("pages"),
        when(text.isNull(), "not valid UTF-8").alias("error"),
    )


def _extract_pages(content: Column, extractor: PageExtractor) -> Column:
    result_type = pa.struct([("pages", pa.list_(pa.string())), ("error", pa.string())])

    def try_extract(file_bytes: bytes) -> pa.Scalar:
        try:
            return pa.scalar({"pages": list(extractor(file_bytes))}, result_type)
        except Exception as error:
            return pa.scalar({"error": repr(error)}, result_type)

    @arrow_udf("pages array<string>, error string")
    def extract_pages(files: pa.Array) -> pa.Array:
        return pa.array([try_extract(file.as_py()) for file in files], result_type)

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return extract_pages.asNondeterministic()(content)


def read_pages(
    spark: SparkSession,
    folder: str,
    extractor: PageExtractor | None = None,
    pattern: str = "*",
) -> DataFrame:
    """Return one row per file, with the ``bank_statements`` columns plus ``path`` and ``error``.

    Files are decoded as UTF-8 text with form feeds between pages, unless an ``extractor`` is given. The statement id
    is the file name if it is numeric, otherwise a hash of the path. The user id comes from a parent directory such as
    ``user-17``. Files whose names start with '.' or '_' are reported as errors.
    """
    content = coalesce("content", lit(b""))
    parse_result = (
        _extract_pages(content, extractor) if extractor else _decode_text_pages(content)
    )
    error_result = struct(lit(None).alias("pages"), "error")
    files_df = read_folder(spark, folder, pattern).withColumn(
        "read", when(isnull("error"), parse_result).otherwise(error_result)
    )
    file_name_id = regexp_extract("path", r"/(-?[0-9]+)(\.[^/]*)?\z", 1).try_cast(
        "bigint"
    )
    return files_df.select(
        coalesce(file_name_id, xxhash64("path")).alias("statement_id"),
        regexp_extract("path", r".*/user-([0-9]+)/", 1)
        .try_cast("bigint")
        .alias("user_id"),
        col("modified_at").cast("timestamp_ntz").alias("uploaded_at"),
        "read.pages",
        "path",
        "read.error",
    )
