"""ISO-8601 parsing and the two text formats the jobs publish.

Accepted instants: a calendar date (``YYYY-MM-DD`` or ``YYYYMMDD``), any single
separator character, a time (``HH``, ``HH:MM``, ``HHMM``, ``HH:MM:SS``,
``HHMMSS``, with an optional fraction after a point or a comma, truncated to
microseconds) and a zone: ``Z``, ``+hh``, ``+hh:mm`` or ``+hhmm`` (or ``-``).
A time without zone, week dates, and offsets of 18 hours or more are refused.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_INSTANT = (
    r"^(?!0000)([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})"  # date, extended or basic
    r"(?s:.)"  # separator
    r"([01][0-9]|2[0-3])(?:(:?)([0-5][0-9])(?:\6([0-5][0-9])(?:[.,]([0-9]+))?)?)?"  # time
    r"(Z|[+-](?:0[0-9]|1[0-7])(?::?[0-5][0-9])?)\z"  # zone
)
# The usual way to write an instant, which a cast reads without taking the text apart.
_PLAIN_INSTANT = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
    r"(?:Z|[+-](?:0[0-9]|1[0-7]):[0-5][0-9])\z"
)
_GROUPS = "\u0001$1|$3|$4|$5|$7|$8|$9|$10"


def plain_instant(text: Column) -> Column:
    """UTC instant of ISO-8601 text in its usual form; null for any other, which ``iso_parts`` may still split."""
    return F.when(text.rlike(_PLAIN_INSTANT), text.try_cast("timestamp"))


def iso_parts(text: Column) -> Column:
    """Split ISO-8601 text into its eight parts, or null when it does not match.

    Parts: year, month, day, hour, minute, second, fraction, zone (empty when omitted).
    Kept as its own column so that the regular expression runs once per value.
    """
    parts = F.split(F.regexp_replace(text, _ISO_INSTANT, _GROUPS), r"\|")
    return F.when(F.startswith(F.element_at(parts, 1), F.lit("\u0001")) & (F.size(parts) == 8), parts)


def instant_from_parts(parts: Column) -> Column:
    """UTC instant from ``iso_parts``; null for impossible dates."""
    year = F.substring(F.element_at(parts, 1), 2, 4)
    minute = F.coalesce(F.nullif(F.element_at(parts, 5), F.lit("")), F.lit("00"))
    second = F.coalesce(F.nullif(F.element_at(parts, 6), F.lit("")), F.lit("00"))
    fraction = F.rpad(F.substring(F.element_at(parts, 7), 1, 6), 6, "0")
    zone = F.element_at(parts, 8)
    zone = (
        F.when(zone == "Z", F.lit("+00:00"))
        .when(F.length(zone) == 3, F.concat(zone, F.lit(":00")))
        .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
        .otherwise(zone)
    )
    canonical = F.concat(
        year, F.lit("-"), F.element_at(parts, 2), F.lit("-"), F.element_at(parts, 3), F.lit("T"),
        F.element_at(parts, 4), F.lit(":"), minute, F.lit(":"), second, F.lit("."), fraction, zone,
    )
    return canonical.try_cast("timestamp")


def parse_iso_instant(text: Column) -> Column:
    """UTC instant (TIMESTAMP) of ISO-8601 text with a zone, or null.

    Single-expression form; DataFrame stages should prefer ``iso_parts`` and
    ``instant_from_parts`` in two projections.
    """
    return F.element_at(F.transform(F.array(iso_parts(text)), instant_from_parts), 1)


def format_utc_seconds(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+00:00`` (session time zone must be UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ssxxx")


def format_utc_millis(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` with a literal ``Z`` (session time zone must be UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")


def window_start(ts: Column, size_seconds: int) -> Column:
    """Start of the epoch-aligned window of ``size_seconds`` that holds ``ts``."""
    micros = F.unix_micros(ts)
    size = F.lit(int(size_seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def epoch_hour(ts: Column) -> Column:
    """Whole hours from the epoch to ``ts``, by which stored readings are laid out."""
    return F.floor(F.unix_seconds(ts) / 3600).cast("bigint")


def plus_seconds(ts: Column, seconds: int) -> Column:
    return ts + F.make_dt_interval(secs=F.lit(int(seconds)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
