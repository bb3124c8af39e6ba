"""Validation and projection of user lines.

A user line is seven label/value pairs, 14 tokens when split on comma,
pipe or colon::

    用户ID:<user>,<label>:<item>,<label>:<cat>,<label>:<merchant>,<label>:<brand>,<label>:<aux>,<label>:<action>

It is valid when it has exactly 14 tokens, its last token is an action code
``0``..``3``, and every value token before it is a plain ASCII digit string.
Values stay text: ``007`` and ``7`` are different ids.

The hot path (valid actions for counters and windows) tests validity with
one anchored pattern on the line and splits only the lines that pass; the
per-outcome path splits once and classifies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions.text import (
    TOKEN_DELIMITERS,
    comma_separated,
    is_action_code,
    is_ascii_digits,
    java_split_tokens,
)
from logpulse.operators.lines import ROUTE_PREFIXES, is_kept_line, route_of
from logpulse.schemas import LINE_KEY, MESSAGE_KEY

USER_TOKENS = 14

# 0-based token positions of the seven values of a user line.
VALUE_FIELDS = {
    "user_id": 1,
    "item_id": 3,
    "cat_id": 5,
    "merchant_id": 7,
    "brand_id": 9,
    "aux": 11,
    "action_type": 13,
}
ACTION_FIELDS = list(VALUE_FIELDS)

# Outcomes of a line, in the order the checks apply.
OUTCOMES = ("short", "merchant", "error", "unknown", "arity", "action", "numeric", "valid")
INVALID_REASONS = ("arity", "action", "numeric")


def _valid_line_pattern() -> str:
    """Anchored pattern matched by exactly the valid user lines (after trailing delimiters go).

    Labels are any text without a delimiter, values 1 to 11 are ASCII
    digits and the last value is an action code.
    """
    label = "[^,|:]*"
    sep = "[,|:]"
    parts = [r"\A" + ROUTE_PREFIXES["user"] + "[0-9]+"]
    for _ in range(5):
        parts.append(sep + label + sep + "[0-9]+")
    parts.append(sep + label + sep + r"[0-3]\z")
    return "".join(parts)


VALID_USER_LINE = _valid_line_pattern()


def is_valid_user_line(line: Column) -> Column:
    """True for user lines that pass every check, with one regular-expression pass."""
    return F.rtrim(line, F.lit(TOKEN_DELIMITERS)).rlike(VALID_USER_LINE)


def tokenize(user_lines: DataFrame) -> DataFrame:
    """Tokens of each user line, split as Java's String.split would."""
    return user_lines.select(*LINE_KEY, java_split_tokens(F.col("line")).alias("tokens"))


def has_user_arity(tokens: Column) -> Column:
    return F.size(tokens) == USER_TOKENS


def has_action_code(tokens: Column) -> Column:
    return F.coalesce(is_action_code(F.try_element_at(tokens, F.lit(-1))), F.lit(False))


def has_numeric_values(tokens: Column) -> Column:
    """Every odd position i < size - 2 holds ASCII digits, for any token count.

    One pattern over the joined tokens, which hold no commas: after a label and
    all pairs of digits and a label that follow it, at most two tokens are left.
    """
    return F.array_join(tokens, ",").rlike(r"\A[^,]*+(?:,[0-9]++,[^,]*+)*+(?:,[^,]*+){0,2}\z")


def _numeric_values_of_full_line(tokens: Column) -> Column:
    """The numeric check for a 14-token line: positions 1, 3, 5, 7, 9 and 11."""
    cond = None
    for pos in range(1, USER_TOKENS - 2, 2):
        one = is_ascii_digits(F.get(tokens, pos))
        cond = one if cond is None else cond & one
    return cond


def filter_arity(tokenized: DataFrame) -> DataFrame:
    """Keep lines with exactly 14 tokens."""
    return tokenized.where(has_user_arity(F.col("tokens")))


def filter_action_code(tokenized: DataFrame) -> DataFrame:
    """Keep lines whose last token is exactly one of '0'..'3'."""
    return tokenized.where(has_action_code(F.col("tokens")))


def filter_numeric_fields(tokenized: DataFrame) -> DataFrame:
    """Keep lines whose value tokens before the action are ASCII digit strings."""
    return tokenized.where(has_numeric_values(F.col("tokens")))


def outcome_of(line: Column, tokens: Column) -> Column:
    """Outcome of a line; ``tokens`` must be the line's tokens for user lines."""
    route = route_of(line)
    return (F.when(~is_kept_line(line), "short")
            .when(route != "user", route)
            .when(~has_user_arity(tokens), "arity")
            .when(~has_action_code(tokens), "action")
            .when(~_numeric_values_of_full_line(tokens), "numeric")
            .otherwise("valid"))


def line_outcomes(lines: DataFrame, *, keep: list[str] | None = None) -> DataFrame:
    """Name the outcome of every line: valid, arity, action, numeric, a route or short.

    The line is split once, in a projection of its own, and the checks read
    the resulting tokens.
    """
    keep = keep or []
    user = F.col("line").startswith(ROUTE_PREFIXES["user"])
    tokens = F.when(user, java_split_tokens(F.col("line")))
    return (lines
            .select(*LINE_KEY, *keep, "line", tokens.alias("_tokens"))
            .select(*LINE_KEY, *keep, "line",
                    outcome_of(F.col("line"), F.col("_tokens")).alias("outcome")))


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Number of lines per outcome."""
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))


def invalid_user_lines(lines: DataFrame) -> DataFrame:
    """User lines that fail validation, with the failed check as ``reason``."""
    return (line_outcomes(lines.where(F.col("line").startswith(ROUTE_PREFIXES["user"])),
                          keep=["ts"])
            .where(F.col("outcome").isin(*INVALID_REASONS))
            .select(*LINE_KEY, "ts", "line", F.col("outcome").alias("reason")))


def valid_user_lines(lines: DataFrame) -> DataFrame:
    """Lines that are valid user lines."""
    return lines.where(is_valid_user_line(F.col("line")))


def value_fields(line: Column) -> list[Column]:
    """The seven values of a valid user line, named."""
    return [F.get(java_split_tokens(line), pos).alias(name) for name, pos in VALUE_FIELDS.items()]


def _token_of_full_line(tokens: Column, pos: int) -> Column:
    """One token of a comma-separated 14-token line, cut out without making the others; null beyond them."""
    if not 0 <= pos < USER_TOKENS:
        return F.lit(None).cast("string")
    until = tokens if pos == USER_TOKENS - 1 else F.substring_index(tokens, ",", pos + 1)
    return F.substring_index(until, ",", -1)


def project_user_actions(lines: DataFrame, *, keep: list[str] | None = None,
                         action_index: int = VALUE_FIELDS["action_type"]) -> DataFrame:
    """The seven value fields of every valid user line, as text, with its source position and time.

    ``keep`` names further line columns to carry along. ``action_index`` is
    the token read as the action, for logs that carry it in another place;
    values there that are no action code count nowhere.
    """
    keep = keep or []
    return (valid_user_lines(lines)
            .select(*LINE_KEY, "ts", *keep, comma_separated(F.col("line")).alias("_tokens"))
            .select(*LINE_KEY, "ts", *keep,
                    *[_token_of_full_line(F.col("_tokens"), pos).alias(name)
                      for name, pos in (VALUE_FIELDS | {"action_type": action_index}).items()]))


def filter_action(actions: DataFrame, action: str = "2") -> DataFrame:
    """User actions of one action code; purchases by default."""
    return actions.where(F.col("action_type") == action)


def user_actions_with(lines: DataFrame, action: str = "2") -> DataFrame:
    """The actions of :func:`project_user_actions` that have one action code; purchases by default.

    A line ends in its action code, but for trailing delimiters, so most other
    lines are left out by their last character, before they are checked as a whole.
    """
    ending = F.col("line").endswith(action)
    for delimiter in TOKEN_DELIMITERS:
        ending = ending | F.col("line").endswith(delimiter)
    return filter_action(project_user_actions(lines.where(ending)), action)


def label_pairs(tokens: Column) -> Column:
    """The seven (label, value) pairs of a 14-token line, keeping the last pair of a repeated label."""
    labels = [F.get(tokens, 2 * i) for i in range(USER_TOKENS // 2)]
    kept = []
    for i, label in enumerate(labels):
        later = [label != other for other in labels[i + 1:]]
        pair = F.struct(label.alias("label"), F.get(tokens, 2 * i + 1).alias("value"))
        if later:
            cond = later[0]
            for c in later[1:]:
                cond = cond & c
            pair = F.when(cond, pair)
        kept.append(pair)
    return F.array_compact(F.array(*kept))


def label_value_map(lines: DataFrame) -> DataFrame:
    """Each valid user line's labels mapped to their values; the last repeated label wins."""
    tokens = java_split_tokens(F.col("line"))
    return (valid_user_lines(lines)
            .select(*LINE_KEY, tokens.alias("_tokens"))
            .select(*LINE_KEY, F.map_from_entries(label_pairs(F.col("_tokens"))).alias("fields")))


def row_key(ts: Column) -> Column:
    """Archive row key: epoch milliseconds of the message time, then the source position and line."""
    return F.concat_ws("-", F.unix_millis(ts).cast("string"),
                       *[F.col(c).cast("string") for c in MESSAGE_KEY],
                       F.col("line_no").cast("string"))


def with_row_key(user_lines: DataFrame) -> DataFrame:
    """Give each user line its stable archive row key."""
    return user_lines.select(*LINE_KEY, row_key(F.col("ts")).alias("row_key"), "line")
