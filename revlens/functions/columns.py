"""Column expressions shared by the jobs. All are built-in Spark SQL functions, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character as Java's ``\s`` defines it: space, tab, line feed, vertical tab, form feed, return.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

# The 32 printable ASCII characters that are neither letters, digits nor space.
ASCII_PUNCTUATION = "\\p{Punct}"

WEEKDAYS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")

# A weekly check-in slot written Day-H:N: a weekday name, hour 0-23 without padding, a positive count.
CHECKIN_ENTRY = "^(Sun|Mon|Tue|Wed|Thu|Fri|Sat)-(0|[1-9]|1[0-9]|2[0-3]):([1-9][0-9]*)\\z"


def hash_bucket(key: Column | str, seed: int = 42, buckets: int = 100) -> Column:
    """First 8 hex digits of md5('<seed>:' || key) as an integer, modulo ``buckets``.

    The value depends only on the key, so a split by it is stable under repartitioning and reruns.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def hash_value(text: Column) -> Column:
    """First 8 hex digits of the md5 of ``text`` as a bigint."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def strict_date(text: Column | str) -> Column:
    """The date written exactly ``yyyy-MM-dd`` when it is a real calendar day, else null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def load_seconds(object_id: Column | str) -> Column:
    """Load time in Unix seconds: the first 8 hex digits of a document id."""
    object_id = F.col(object_id) if isinstance(object_id, str) else object_id
    return F.conv(F.substring(object_id, 1, 8), 16, 10).cast("bigint")


def strip_punctuation(text: Column) -> Column:
    """Delete ASCII punctuation, then turn each ASCII digit into one space. Null stays null."""
    return F.regexp_replace(F.regexp_replace(text, ASCII_PUNCTUATION, ""), "[0-9]", " ")


def split_tokens(text: Column) -> Column:
    """Lower-case and split at every single white-space character.

    Leading and inner empty tokens stay, trailing ones go; all-white-space text gives no tokens and empty
    (or null) text gives one empty token.
    """
    lowered = F.lower(F.coalesce(text, F.lit("")))
    trimmed = F.regexp_replace(lowered, WHITESPACE + "+\\z", "")
    return (
        F.when(lowered == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WHITESPACE, -1))
    )


def checkin_day(entry: Column) -> Column:
    """Weekday number, Sun=0 to Sat=6, of a well-formed check-in entry."""
    day = F.regexp_extract(entry, CHECKIN_ENTRY, 1)
    expr = F.lit(None).cast("int")
    for number, name in reversed(list(enumerate(WEEKDAYS))):
        expr = F.when(day == name, F.lit(number)).otherwise(expr)
    return expr


def checkin_bucket(day: Column, hour: Column) -> Column:
    """Weekly bucket 5*d + h: d is 0 for Sat-Sun, 1 for Mon-Tue, 2 for Wed-Fri; h bands hours 0-5, 6-9,
    10-15, 16-19 and 20-23 as 0 to 4."""
    d = F.when(day.isin(0, 6), 0).when(day.isin(1, 2), 1).otherwise(2)
    h = F.when(hour <= 5, 0).when(hour <= 9, 1).when(hour <= 15, 2).when(hour <= 19, 3).otherwise(4)
    return (d * 5 + h).cast("int")
