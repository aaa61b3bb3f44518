"""Events written in the usual way, taken apart by one regular expression.

Nearly every producer writes an envelope of plain members: names and texts
without escapes, short decimal numbers, version ``1``.  For those, matching is
several times faster than parsing into a ``VARIANT`` and reading each member from it.  The
expression accepts only what is valid JSON and passes the structural checks,
with the members in any order, further simple members among them, and the last
of repeated ones counting.  Any other value, such as an event with two payloads, gives null and has to be parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..settings import REQUIRED_FIELDS, REQUIRED_PAYLOAD_FIELDS
from .json_values import as_text

# Characters are listed one by one, and repeated greedily, as Java matches those fastest.  What follows can never begin with one of them.
_SPACE = r"[ \t\n\r]*"
_CHAR = r'[^"\\' + "".join(rf"\x{n:02x}" for n in range(32)) + "]"
_TEXT = rf'"({_CHAR}+)"'
_ESCAPED_TEXT = rf'"(?:{_CHAR}+|\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{{4}}))*+"'
# Short enough for a cast to give the double that a parser gives; -0 is left to the parser.
_NUMBER = r"(?:0|-?[1-9][0-9]{0,8})(?:\.[0-9]{1,6})?"
# Parts are set apart by a character that no JSON text holds.
_MARK = "\u0001"


def _object_of(members: dict[str, str]) -> str:
    """An expression for an object that has all ``members``, each with one group for its value.

    The empty group ``has<member>`` after a member is set once that member was there, which the end of the expression asks for.
    """
    colon, has = f"{_SPACE}:{_SPACE}", {name: "has" + name.replace("_", "") for name in members}
    named = [f'"{name}"{colon}{value}(?<{has[name]}>)' for name, value in members.items()]
    other = f'(?!"(?:{"|".join(members)})")"{_CHAR}*"{colon}(?:"{_CHAR}*"|{_NUMBER}|true|false|null)'
    member = f'{_SPACE}(?:{"|".join([*named, other])}){_SPACE}(?:,(?={_SPACE}")|(?=\\}}))'
    return rf"\{{(?:{member})*+\}}" + "".join(rf"\k<{group}>" for group in has.values())


_PAYLOAD = _object_of({name: {"sensor_id": _TEXT, "location": f"(null|{_ESCAPED_TEXT})"}.get(name, f"({_NUMBER})") for name in REQUIRED_PAYLOAD_FIELDS})
# What a first payload had would count for a second one, so none may follow.
_ONLY_PAYLOAD = rf'({_PAYLOAD})(?![^{_MARK}]*"payload")'
_EVENT = rf"^{_object_of({name: {'schema_version': '(1)', 'payload': _ONLY_PAYLOAD}.get(name, _TEXT) for name in REQUIRED_FIELDS})}{_SPACE}\z"
# Every other group is an empty one; those of the payload's members follow on that of the payload, the last member.
_VALUE_GROUPS = [*range(1, 2 * len(REQUIRED_FIELDS) - 1, 2), *range(2 * len(REQUIRED_FIELDS), 2 * len(REQUIRED_FIELDS + REQUIRED_PAYLOAD_FIELDS), 2)]


def envelope_members(text: Column) -> Column:
    """The event's values as an array: after an empty place 0 the envelope's, in the order of ``REQUIRED_FIELDS``, with the payload's members in its place.

    Place 0 is not empty if the text is not plain.
    """
    found = F.regexp_replace(text, _EVENT, "".join(f"{_MARK}${group}" for group in _VALUE_GROUPS))
    return F.when(F.startswith(text, F.lit("{")), F.split(found, _MARK))


def payload_members(envelope: Column) -> Column:
    """The payload's values among ``envelope_members``, in the order of ``REQUIRED_PAYLOAD_FIELDS``; null if the event is not plain."""
    return F.when(F.get(envelope, F.lit(0)) == "", F.slice(envelope, 1 + len(REQUIRED_FIELDS), len(REQUIRED_PAYLOAD_FIELDS)))


def plain_event(envelope: Column, payload: Column) -> Column:
    """The event's texts and numbers as a struct, or null if it is not plain."""
    texts = [F.get(envelope, F.lit(n)).alias(name) for n, name in enumerate(REQUIRED_FIELDS, 1) if name not in ("schema_version", "payload")]
    part = {name: F.get(payload, F.lit(n)) for n, name in enumerate(REQUIRED_PAYLOAD_FIELDS)}
    location = part["location"]
    inside = F.when(location.contains("\\"), as_text(F.try_parse_json(location))).when(location != "null", F.substring(location, F.lit(2), F.length(location) - 2))
    return F.when(payload.isNotNull(), F.struct(*texts, F.struct(
        part["sensor_id"].alias("sensor_id"), inside.alias("location"),
        *[part[name].cast("double").alias(name) for name in ("temperature_c", "humidity_pct")]).alias("payload")))
