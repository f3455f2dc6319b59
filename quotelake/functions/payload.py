"""Parsing of raw quote responses.

A response is a JSON object. Its class is decided in this order: not a JSON object (or truncated)
is ``parse_error``; an ``Error Message`` key is ``api_error``; a ``Note`` key is ``rate_limited``;
a missing, non-object or empty ``Global Quote`` is ``no_quote``; a numeric field that is present but
does not convert is ``parse_error``. Absent numeric fields are 0, an absent change percent is "0%".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Provider field keys inside "Global Quote", by the column they fill.
DOUBLE_FIELDS = {
    "open": "02. open",
    "high": "03. high",
    "low": "04. low",
    "price": "05. price",
    "previous_close": "08. previous close",
    "change": "09. change",
}
VOLUME_FIELD = "06. volume"
CHANGE_PERCENT_FIELD = "10. change percent"

# Decimal or exponent text with optional sign and surrounding white space, or NaN / inf(inity).
_DOUBLE_TEXT = r"^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$"
_NAN_TEXT = r"(?i)^\s*[+-]?nan\s*$"
_POS_INF_TEXT = r"(?i)^\s*\+?inf(?:inity)?\s*$"
_NEG_INF_TEXT = r"(?i)^\s*-inf(?:inity)?\s*$"
_INTEGER_TEXT = r"^[+-]?\d+\z"

STRING_MAP = "map<string,string>"
STRICT = {"allowSingleQuotes": "false"}


def is_one_value(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else.

    The parser stops at the end of the first value. Read as the first of two array elements, a
    value with further text behind it fails to give both."""
    both = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", STRICT)
    return F.coalesce((F.size(both) == 2) & (both[1] == "0"), F.lit(False))


def top_level(payload: Column) -> Column:
    """The response as a map of key to value text; NULL when it is not one JSON object and nothing else."""
    return F.when(is_one_value(payload), F.from_json(payload, STRING_MAP, STRICT))


def quote_object(payload: Column) -> Column:
    """The Global Quote object as a map; NULL when absent or not an object."""
    return F.from_json(payload, f"struct<`Global Quote`: {STRING_MAP}>", STRICT).getField("Global Quote")


def to_double(text: Column) -> Column:
    """Converts provider text to a double; NULL when it is not a number."""
    stripped = F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
    value = (F.when(stripped.isin("+nan", "-nan"), F.lit(float("nan")))
             .otherwise(stripped.try_cast("double")))
    return F.when(text.rlike(_DOUBLE_TEXT), value)


def to_volume(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


NUMERIC_KEYS = dict(DOUBLE_FIELDS, volume=VOLUME_FIELD)


def field_texts(quote: Column) -> dict[str, Column]:
    """Raw text of each numeric field (NULL when absent) and whether it is present."""
    out = {}
    for name, key in NUMERIC_KEYS.items():
        out[f"_t_{name}"] = quote.getItem(key)
        out[f"_h_{name}"] = F.map_contains_key(quote, key)
    return out


def converted(name: str) -> Column:
    """Typed value of a staged field text: absent is 0, malformed is NULL."""
    text, present = F.col(f"_t_{name}"), F.col(f"_h_{name}")
    if name == "volume":
        return F.when(~present, F.lit(0).cast("bigint")).otherwise(to_volume(text))
    return F.when(~present, F.lit(0.0)).otherwise(to_double(text))


def change_percent(quote: Column) -> Column:
    return F.when(~F.map_contains_key(quote, CHANGE_PERCENT_FIELD), F.lit("0%")).otherwise(
        quote.getItem(CHANGE_PERCENT_FIELD))


def error_class(top: Column, quote: Column) -> Column:
    """Error class from the staged columns ``_h_*`` (present) and ``_v_*`` (converted)."""
    bad = None
    for name in NUMERIC_KEYS:
        b = F.col(f"_h_{name}") & F.col(f"_v_{name}").isNull()
        bad = b if bad is None else bad | b
    return (
        F.when(top.isNull(), F.lit("parse_error"))
        .when(F.map_contains_key(top, "Error Message"), F.lit("api_error"))
        .when(F.map_contains_key(top, "Note"), F.lit("rate_limited"))
        .when(quote.isNull() | (F.size(quote) == 0), F.lit("no_quote"))
        .when(bad, F.lit("parse_error"))
    )
