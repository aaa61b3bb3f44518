"""Column expressions for untrusted JSON held in binary record values.

Values are decoded strictly, the way a conventional JSON decoder does it:

* the bytes must be valid UTF-8 (a leading byte-order mark is not allowed);
* the text must be exactly one JSON value, optionally surrounded by white
  space; trailing text is an error;
* the bare tokens ``NaN``, ``Infinity`` and ``-Infinity`` are accepted as numbers;
* repeated member names are allowed and the last one wins (this needs
  ``spark.sql.variant.allowDuplicateKeys``, set by ``configure_session``).

Parsed values are kept as ``VARIANT`` so that absent members, JSON nulls,
strings and numbers stay distinguishable.  Everything here is a native Spark
expression: no Python runs per record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel strings (NUL-prefixed, so a real text cannot produce them by accident
# except through a literal escaped NUL) used to carry information through the parser.
_NONFINITE_MARK_PREFIX = "\u0000"

# A bare NaN / Infinity / -Infinity token that stands outside any JSON string:
# it must be followed by an even number of unescaped double quotes.
_OUTSIDE_STRING = r'(?=[^"\\]*+(?:\\.[^"\\]*+)*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"\\]*+(?:\\.[^"\\]*+)*+)*+$)'
_NONFINITE_TOKEN = r"(?s)(-?Infinity|NaN)" + _OUTSIDE_STRING
# Each such token becomes a one-element array holding a marked string.  An array
# fails every check a non-finite number fails (it is not an object, a string or
# a version number), and number coercion turns it back into NaN or an infinity.
_NONFINITE_REPLACEMENT = '["\\\\u0000$1"]'


def decode_utf8(value: Column) -> Column:
    """Strictly decoded UTF-8 text of a binary column; null when null or invalid."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _mark_nonfinite(text: Column) -> Column:
    has_token = text.contains("NaN") | text.contains("Infinity")
    return F.when(has_token, F.regexp_replace(text, _NONFINITE_TOKEN, _NONFINITE_REPLACEMENT)).otherwise(text)


def end_mark(text: Column) -> Column:
    """A digest of the text, which the text itself cannot hold."""
    return F.md5(text.cast("binary"))


def wrap_for_parse(text: Column, mark: Column) -> Column:
    """Wrap decoded text so that a single parse can detect trailing text.

    The text becomes the first element of a two-element array whose second
    element is its ``end_mark``.  The newline before the mark keeps an
    unterminated string from swallowing it.
    """
    return F.try_parse_json(F.concat(F.lit("["), _mark_nonfinite(text), F.lit('\n,"'), mark, F.lit('"]')))


def is_one_value(wrapped: Column, mark: Column) -> Column:
    """Whether the text given to ``wrap_for_parse`` was exactly one JSON value: its mark, which ends the array, is the second element."""
    return F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == mark, F.lit(False))


def unwrap_parsed(wrapped: Column) -> Column:
    """The value that ``wrap_for_parse`` has parsed."""
    return F.variant_get(wrapped, "$[0]", "variant")


_KIND_BY_FIRST_CHAR = {'"': "string", "{": "object", "[": "array", "n": "null", "t": "boolean", "f": "boolean"}


def json_type(v: Column) -> Column:
    """Type of a variant value: absent, null, object, array, string, boolean or number.

    ``absent`` stands for SQL NULL, which is what a lookup of a missing member
    returns.  The type is read from the first character of the value's JSON
    text (looked up once in a small map), which is far cheaper than
    describing the value's schema.  Only a number too large for a double needs
    that: its text is that of an infinity, in quotes.
    """
    kinds = F.create_map(*[F.lit(x) for pair in _KIND_BY_FIRST_CHAR.items() for x in pair])
    first = F.substring(F.to_json(v), 1, 1)
    infinite = F.to_json(v).isin('"Infinity"', '"-Infinity"') & (F.schema_of_variant(v) != "STRING")
    return F.when(v.isNull(), F.lit("absent")).when(first == '"', F.when(infinite, F.lit("number")).otherwise(F.lit("string"))).otherwise(
        F.coalesce(kinds[first], F.lit("number")))


def text_is_object(text: Column) -> Column:
    """For text that parsed as one JSON value: whether that value is an object."""
    return F.regexp_extract(text, r"^[ \t\n\r]*(.)", 1) == "{"


def is_integer_literal(v: Column) -> Column:
    """True when the variant is a JSON number written without fraction or exponent."""
    return F.to_json(v).rlike("^-?[0-9]+$")


def member(v: Column, name: str) -> Column:
    """Member ``name`` of an object variant, as a variant (SQL NULL when absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def member_names(v: Column) -> Column:
    """Distinct member names of an object variant, as array<string>."""
    return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))


def as_text(v: Column) -> Column:
    """The string held by a variant, or null when it is not a JSON string.

    Of all JSON values only strings can be read as binary.
    """
    return F.try_variant_get(v, "$", "binary").cast("string")


def nonfinite_marker(v: Column) -> Column:
    """``NaN``, ``Infinity`` or ``-Infinity`` when the variant stands for that bare token, else null."""
    first = F.try_variant_get(v, "$[0]", "string")  # only an array has one
    is_marker = (
        F.try_variant_get(v, "$[1]", "variant").isNull()
        & first.isin(_NONFINITE_MARK_PREFIX + "NaN", _NONFINITE_MARK_PREFIX + "Infinity", _NONFINITE_MARK_PREFIX + "-Infinity")
    )
    return F.when(is_marker, F.substring(first, 2, 16))


def missing_names(v: Column, required: tuple[str, ...]) -> Column:
    """Sorted array of the ``required`` member names absent from an object variant."""
    flags = [F.when(member(v, name).isNull(), F.lit(name)) for name in sorted(required)]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())
