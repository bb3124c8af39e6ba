"""From messages to routed lines.

A message payload holds one or more log lines separated by ``\\n``. The
whole payload is trimmed first (leading and trailing characters up to
U+0020), then cut at every newline; the pieces themselves are not trimmed,
so a CRLF payload leaves ``\\r`` on every line but the last. Lines of four
characters or fewer are dropped, and the rest are routed by prefix.

Routing is a column, not a shuffle: each output selects its route with a
filter, and a route never needs all of its lines in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions.text import java_trim
from logpulse.schemas import LINE_KEY, MESSAGE_KEY

# Line prefixes that select a route (five characters, ASCII colon).
ROUTE_PREFIXES = {
    "user": "用户ID:",
    "merchant": "商家ID:",
    "error": "错误ID:",
}
UNKNOWN_ROUTE = "unknown"

MIN_LINE_LENGTH = 5

LINE_COLUMNS = MESSAGE_KEY + ["line_no", "ts", "line"]


def message_values(messages: DataFrame) -> DataFrame:
    """The envelope with the payload as text, unchanged (a null payload stays null)."""
    return messages.select(*MESSAGE_KEY, "ts", F.col("value").cast("string").alias("value"))


def split_lines(messages: DataFrame, *, keep: list[str] | None = None) -> DataFrame:
    """One row per line of each message, with its 0-based position ``line_no``.

    A null payload yields no rows; a payload that is empty after trimming
    yields one empty line. Inner empty lines are kept. ``keep`` names
    further message columns to carry onto every line.
    """
    keep = keep or []
    pieces = F.split(java_trim(F.col("value").cast("string")), "\n")
    return (messages
            .select(*MESSAGE_KEY, "ts", *keep, F.posexplode(pieces).alias("line_no", "line"))
            .select(*LINE_COLUMNS, *keep))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that came from redelivered copies of a message.

    Copies are identical, so their lines agree position by position and a
    hash aggregate over all columns drops them. Running this after the
    narrow per-line work keeps the shuffle to the columns still needed.
    """
    return lines.distinct()


def is_kept_line(line: Column) -> Column:
    """Lines longer than four characters (code points; ``\\r`` and spaces count)."""
    return F.length(line) >= MIN_LINE_LENGTH


def drop_short_lines(lines: DataFrame) -> DataFrame:
    """Keep lines longer than four characters; ``line_no`` keeps its gaps."""
    return lines.where(is_kept_line(F.col("line")))


def route_of(line: Column) -> Column:
    """The route named by the line's exact, case-sensitive prefix."""
    expr = None
    for route, prefix in ROUTE_PREFIXES.items():
        cond = line.startswith(prefix)
        expr = F.when(cond, route) if expr is None else expr.when(cond, route)
    return expr.otherwise(UNKNOWN_ROUTE)


def tag_route(lines: DataFrame) -> DataFrame:
    """Add ``route``: user, merchant, error or unknown."""
    return lines.withColumn("route", route_of(F.col("line")))


def select_route(lines: DataFrame, route: str) -> DataFrame:
    """Lines of one route, without the route column.

    The prefix test is applied directly so it can run before any other
    per-line work.
    """
    if route == UNKNOWN_ROUTE:
        cond = route_of(F.col("line")) == UNKNOWN_ROUTE
    else:
        cond = F.col("line").startswith(ROUTE_PREFIXES[route])
    out = lines.where(cond)
    return out.drop("route") if "route" in out.columns else out


def route_user(lines: DataFrame) -> DataFrame:
    """User log lines."""
    return select_route(lines, "user")


def route_merchant(lines: DataFrame) -> DataFrame:
    """Merchant log lines; their body is opaque and nothing consumes them."""
    return select_route(lines, "merchant")


def route_error(lines: DataFrame) -> DataFrame:
    """Error log lines. User lines that fail validation are not errors."""
    return select_route(lines, "error")


def merchant_ids(lines: DataFrame) -> DataFrame:
    """The id of each merchant line, as written: what follows the prefix up to a comma, pipe or colon."""
    return lines.select(*LINE_KEY, F.regexp_extract("line", r"^商家ID:([^,|:]*)", 1).alias("merchant_id"))
