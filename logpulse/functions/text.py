"""Column expressions that follow the JVM string rules the log format was built on.

Lines and tokens of the log format are defined by Java's ``String.trim`` and
``String.split`` rules; these expressions reproduce those rules with
built-in Spark functions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by Java's String.trim: every code point from U+0000 to U+0020.
JAVA_TRIM_CHARS = "".join(chr(c) for c in range(0x00, 0x21))

# Delimiters between the label and value tokens of a user line.
TOKEN_DELIMITERS = ",|:"
TOKEN_SPLIT_PATTERN = "[,|:]"

# Action codes of a user line, with the counter each code feeds.
ACTION_NAMES = {"0": "click", "1": "add", "2": "buy", "3": "favor"}
ACTION_CODES = tuple(ACTION_NAMES)

DIGITS_PATTERN = r"\A[0-9]+\z"


def java_trim(col: Column) -> Column:
    """Strip leading and trailing characters U+0000..U+0020, as Java's trim does.

    Spark's ``trim`` only removes spaces, so tabs, carriage returns and
    newlines at either end would survive it. Most payloads start after U+0020
    and end in a digit; they stay as they are, without being read whole.
    """
    in_digit = F.lit(False)
    for digit in "0123456789":
        in_digit = in_digit | col.endswith(digit)
    return F.when((col > " ") & ~col.startswith(" ") & in_digit, col).otherwise(F.btrim(col, F.lit(JAVA_TRIM_CHARS)))


def java_split_tokens(line: Column) -> Column:
    """Split on comma, pipe or colon, dropping trailing empty tokens.

    Java's ``split`` discards trailing empty strings while Spark keeps them,
    so the trailing run of delimiters is removed before splitting. Empty
    tokens between delimiters stay.
    """
    return F.split(F.rtrim(line, F.lit(TOKEN_DELIMITERS)), TOKEN_SPLIT_PATTERN)


def comma_separated(line: Column) -> Column:
    """The tokens of :func:`java_split_tokens` as one text, with a comma between them."""
    text = F.rtrim(line, F.lit(TOKEN_DELIMITERS))
    for delimiter in TOKEN_DELIMITERS.replace(",", ""):
        text = F.replace(text, F.lit(delimiter), F.lit(","))
    return text


def is_ascii_digits(col: Column) -> Column:
    """True when the text is non-empty and made only of ASCII digits 0-9.

    The pattern is anchored with ``\\A`` and ``\\z``: ``$`` would also accept a
    trailing carriage return.
    """
    return col.rlike(DIGITS_PATTERN)


def is_action_code(col: Column) -> Column:
    """True when the text is exactly one of the action codes '0'..'3'."""
    return col.isin(*ACTION_CODES)
