"""Strict date parsing. Malformed strings and invalid calendar dates return null."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, month, when, year

from thinfile.functions.numeric import column


def parse_ledger_date(text: Column | str) -> Column:
    """Parse a date in ``YYYY-MM-DD`` or ``YYYY-MM-D`` format."""
    text = column(text)
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{1,2}\z"), text.try_cast("date")
    )


def parse_statement_date(text: Column | str) -> Column:
    """Parse a date in ``DD-MM-YYYY`` format."""
    text = column(text)
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(
        text.rlike(r"\A[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}\z"), iso_date.try_cast("date")
    )


def month_index(date: Column | str) -> Column:
    """Return a calendar month index that increases monotonically across years."""
    return year(date) * 12 + month(date)
