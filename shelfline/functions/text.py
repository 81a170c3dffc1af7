"""Column expressions that clean and parse raw listing text.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the work stays inside whole-stage code generation on the
executors; there are no Python UDFs.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell tokens that the feed uses for a missing value (pandas' default
# ``na_values`` list, the empty string included).
NULL_WORDS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# The 29 characters that Python's ``str.strip()`` treats as white space:
# tab, line feed, vertical tab, form feed, carriage return, the four
# information separators, space, next line, no-break space, ogham space mark,
# en quad through hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    "           "
    "    　"
)

# The same set as a Java regex character class body (escaped code points).
WS_CLASS = "".join(f"\\x{{{ord(c):04x}}}" for c in WHITESPACE)

# A whole cell that is a plain decimal or exponent number, optionally signed
# and padded with white space.
_NUMBER_CELL = f"^[{WS_CLASS}]*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[{WS_CLASS}]*$"

# After all but digits and dots are deleted: exactly one decimal number.
_PLAIN_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_word_to_null(c: str | Column) -> Column:
    """Null when the whole cell is one of ``NULL_WORDS``; padded words stay."""
    c = col_of(c)
    return F.when(~c.isin(NULL_WORDS), c)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text and case stay."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (SQL ``TRIM``)."""
    return F.trim(col_of(c))


def is_blank(c: str | Column) -> Column:
    """True for null, or for text that is empty after space-trimming."""
    c = col_of(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def is_null_or_empty(c: str | Column) -> Column:
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def _decimal_from_digits_and_dots(c: Column) -> Column:
    kept = F.regexp_replace(c, r"[^0-9.]", "")
    return F.when(kept.rlike(_PLAIN_DECIMAL), kept.try_cast("double"))


def parse_money(c: str | Column) -> Column:
    """Keep digits and dots, then read one decimal number; otherwise null.

    Signs, currency marks and letters are deleted, so ``Rs. 499`` reads as
    0.499 and ``-5`` as 5; ``1.2.3`` and a lone dot are null.
    """
    return _decimal_from_digits_and_dots(col_of(c))


def parse_percent(c: str | Column) -> Column:
    """Same rule as money: ``64%`` is 64.0, not 0.64."""
    return _decimal_from_digits_and_dots(col_of(c))


def parse_count(c: str | Column) -> Column:
    """Keep digits only; empty gives null (``1.2K`` reads as 12)."""
    kept = F.regexp_replace(col_of(c), r"[^0-9]", "")
    return F.when(kept != F.lit(""), kept.try_cast("long"))


def parse_rating(c: str | Column) -> Column:
    """A signed decimal or exponent number with optional padding, else null.

    ``4.5d``, ``|``, ``NaN`` and ``4.5 out of 5`` are null.
    """
    c = col_of(c)
    return F.when(c.rlike(_NUMBER_CELL), strip_ws(c).try_cast("double"))


def split_items(c: str | Column, sep: str) -> Column:
    """Split on every literal ``sep``; null or empty text gives no items.

    Empty pieces are kept so positions match the source list.
    """
    c = col_of(c)
    return F.when(
        c.isNull() | (c == F.lit("")), F.array().cast("array<string>")
    ).otherwise(F.split(c, re.escape(sep), -1))


def item_count(c: str | Column, sep: str) -> Column:
    """Number of pieces after splitting on ``sep``; 0 for null or empty."""
    return F.size(split_items(c, sep))


def word_count(c: str | Column) -> Column:
    """Maximal runs of non-white-space characters; 0 for null."""
    c = col_of(c)
    return F.coalesce(F.regexp_count(c, F.lit(f"[^{WS_CLASS}]+")), F.lit(0)).cast("int")


def words(c: str | Column) -> Column:
    """Array of the maximal non-white-space runs of a text."""
    return F.regexp_extract_all(col_of(c), F.lit(f"([^{WS_CLASS}]+)"), 1)


def alnum_terms(c: str | Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits (repeats kept)."""
    return F.regexp_extract_all(F.lower(col_of(c)), F.lit(r"([\p{L}\p{Nd}]+)"), 1)


def remove_ws(c: str | Column) -> Column:
    """Delete every white space character anywhere in the text."""
    return F.regexp_replace(col_of(c), f"[{WS_CLASS}]", "")
