"""Text cleaning for statement narrations and classifier responses."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    try_element_at,
    when,
)

from thinfile.functions.numeric import column
from thinfile.schemas import STATEMENT_CATEGORIES

UNRECOGNISED = STATEMENT_CATEGORIES[-1]

# Unicode whitespace, ending at the ideographic space (U+3000). Excludes four ASCII separators that isspace() accepts.
WHITE_SPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)

# A letter, digit or underscore of any script.
WORD_CHARACTER = r"[\p{L}\p{N}_]"

# Patterns that identify a payment or payee in a narration: the UPI number and the handle.
PAYMENT_IDENTIFIERS = (r"UPI:[0-9]+:", rf"@{WORD_CHARACTER}+")


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's ``trim`` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return ~coalesce(column(text).rlike(r"(?U)\S"), lit(False))


def words(text: Column | str) -> Column:
    """Split text into words on Unicode whitespace."""
    return regexp_extract_all(text, lit(r"(?U)\S+"), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_first_match(text: Column | str, pattern: str) -> Column:
    """Extract and trim the first capture group of the first match, or return null if there is no match."""
    return trim_whitespace(nullif(regexp_extract(text, pattern, 1), lit("")))


def parse_amount(token: Column | str) -> Column:
    """Parse an amount such as '-1,250.00'. Return null for anything else, such as '-' or '90.00Cr'."""
    digits = replace(token, lit(","))
    return when(digits.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), digits.try_cast("double"))


def scrub_description(narration: Column | str) -> Column:
    """Remove payment identifiers from a narration and trim it."""
    for pattern in PAYMENT_IDENTIFIERS:
        narration = regexp_replace(narration, pattern, "")
    return trim_whitespace(narration)


def clean_reply(reply: Column | str) -> Column:
    """Trim, lowercase and remove quotes from a classifier response, in that order."""
    return translate(lower(trim_whitespace(reply)), "'\"", "")


def normalize_category(
    reply: Column | str, allowed: Sequence[str] = STATEMENT_CATEGORIES
) -> Column:
    """Map a classifier response to an allowed category, or to null if none matches."""
    categories = lit(list(allowed))
    return try_element_at(map_from_arrays(categories, categories), clean_reply(reply))
