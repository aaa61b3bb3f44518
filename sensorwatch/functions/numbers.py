"""Numeric coercion of JSON measures, exact means and exact decimal rounding.

Measures are read leniently: JSON numbers, booleans (1.0 / 0.0), numeric
strings with optional white space, sign, fraction, exponent and single
underscores between digits, and ``nan`` / ``inf`` / ``infinity`` in any case.

Sums and means are exact: each double is split into whole numbers that add
without loss, whatever the order, and the mean is the double nearest to their
quotient.  It is rounded to two decimals by its exact binary value, ties to
even (so 2.675, stored as 2.67499999..., rounds to 2.67).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .json_values import nonfinite_marker

_DIGITS = r"[0-9](?:_?[0-9])*"
_NUMERAL = rf"(?U)^\s*[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?\s*$"
_NONFINITE_TEXT = r"(?iU)^\s*([+-]?)(nan|inf|infinity)\s*$"
_STRIP = r"(?U)^\s+|\s+$|_"

# A double is summed in five whole numbers, each worth 2**-24 of the one before.
PARTS = 5
PART_UNIT = 2.0**24
# Larger values are summed as they are.
PART_LIMIT = 2.0**31


def _nan() -> Column:
    return F.lit(float("nan"))


def _inf(sign: str = "+") -> Column:
    return F.lit(float(sign + "inf"))


def _nonfinite_value(token: Column) -> Column:
    return F.when(token == "NaN", _nan()).when(token == "Infinity", _inf()).when(token == "-Infinity", _inf("-"))


def text_to_double(text: Column) -> Column:
    """Double value of numeric text, or null."""
    sign_word = F.regexp_extract(text, _NONFINITE_TEXT, 1)
    word = F.lower(F.regexp_extract(text, _NONFINITE_TEXT, 2))
    nonfinite = F.when(word == "nan", _nan()).when(sign_word == "-", _inf("-")).otherwise(_inf())
    return (
        F.when(text.rlike(_NUMERAL), F.regexp_replace(text, _STRIP, "").try_cast("double"))
        .when(text.rlike(_NONFINITE_TEXT), nonfinite)
    )


def coerce_double(text: Column, number: Column, v: Column) -> Column:
    """Floating-point value of a JSON measure, or null when it is not numeric.

    The measure is given as it can be read: as ``text``, as ``number``, and as the variant ``v``, used if it is neither.
    """
    return F.when(text.isNotNull(), text_to_double(text)).otherwise(F.coalesce(number, _nonfinite_value(nonfinite_marker(v))))


def round_binary_half_even(x: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals by its exact binary value, ties to even.

    ``y = x * 10**digits`` is rounded to the nearest integer.  When ``y`` lands
    exactly on a half, the sign of the product's rounding error (computed
    exactly with Dekker's two-product split of ``x``) tells on which side the
    exact product lies.  NaN, infinities and values too large to carry
    decimals are returned unchanged.
    """
    scale = float(10**digits)
    y = x * F.lit(scale)
    c = x * F.lit(134217729.0)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(scale) - y) + lo * F.lit(scale)
    r = F.rint(y)
    tie = F.abs(y - r) == F.lit(0.5)
    k = F.when(tie & (err > 0), y + F.lit(0.5)).when(tie & (err < 0), y - F.lit(0.5)).otherwise(r)
    passthrough = F.isnan(x) | (F.abs(x) >= F.lit(1e15))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(passthrough, x).otherwise(k / F.lit(scale))


def whole_parts(x: Column) -> tuple[list[Column], Column]:
    """``x`` as whole numbers that sum exactly, and what they leave of it.

    Nothing is left of a value below 2**31 that is a multiple of 2**-96, as every
    double beyond 10**-12 is.  Larger values, infinities and NaN are left whole.
    """
    small = F.abs(x) < PART_LIMIT
    scaled = [F.rint(x * PART_UNIT**k) for k in range(PARTS)]
    parts = [scaled[0], *[after - before * PART_UNIT for before, after in zip(scaled, scaled[1:], strict=False)]]
    left = F.when(small, x - scaled[-1] * PART_UNIT ** (1 - PARTS)).otherwise(x)
    return [F.when(small, p).otherwise(0.0).cast("bigint") for p in parts], left


def sum_columns(prefix: str) -> list[str]:
    """The columns that hold one exact sum."""
    return [*[f"{prefix}_{k}" for k in range(PARTS)], f"{prefix}_left"]


def exact_sum(x: Column, prefix: str) -> list[Column]:
    """Aggregates that sum ``x`` exactly, into ``sum_columns(prefix)``; a group may have up to 2**32 values."""
    parts, left = whole_parts(x)
    return [F.sum(c).alias(name) for c, name in zip([*parts, left], sum_columns(prefix), strict=True)]


def with_means(df: DataFrame, means: dict[str, tuple[str, Column]], digits: int | None = 2, keep_sums: bool = False) -> DataFrame:
    """Replace exact sums by means (or keep both): column name -> (the sum's prefix, how many values it has).

    Each mean is the double nearest the exact one, rounded to ``digits``
    decimals if given, and null without values.
    """
    near, exact = {}, {}
    for name, (prefix, count) in means.items():
        *sums, left = map(F.col, sum_columns(prefix))
        n = F.nullif(count, F.lit(0))
        total = F.lit(0.0)
        for part in reversed(sums):
            total = total / PART_UNIT + part
        near[f"_{name}"] = total / n
        # What the sum has beyond n times this quotient is exact again, and small enough for one double.
        rest = F.lit(0).cast("bigint")
        beyond = [F.try_subtract(s, F.try_multiply(n.cast("bigint"), q)) for s, q in zip(sums, whole_parts(F.col(f"_{name}"))[0], strict=True)]
        for part in beyond[:-1]:
            rest = F.try_add(F.try_multiply(rest, F.lit(int(PART_UNIT))), part)
        rest = (rest + beyond[-1] / PART_UNIT) * PART_UNIT ** (2 - PARTS)
        exact[name] = F.col(f"_{name}") + F.coalesce(rest / n, F.lit(0.0)) + left / n
    out = df.withColumns(near).withColumns(exact)
    if digits is not None:
        out = out.withColumns({name: round_binary_half_even(F.col(name), digits) for name in means})
    return out.drop(*near, *[c for prefix, _ in means.values() for c in sum_columns(prefix) if not keep_sums])
