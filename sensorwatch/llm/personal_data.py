"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the plain forms.  A character tagger, trained on what the
patterns find in a sample, adds forms that they miss, such as phone numbers
without a country code.  Long texts are tagged in overlapping windows; each
character takes its tag from the window in whose middle it lies, and spans
are read off the whole text's tags.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .sequence_tagger import Tagger, character_codes
from .tables import from_row, map_rows, saved, with_row

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

WINDOW = 64
STRIDE = WINDOW // 2
# How many different texts with personal data the tagger learns from at most, and how many without.
TRAINING_TEXTS = 3_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number can only begin where a run of digits does, which keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")
_NUMERIC = re.compile(r"[0-9+().\- ]+")


def _emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    return found


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """The plain forms, by kind as in ``KINDS`` and then by place: (kind, start, end) in characters."""
    if not _TELLING.search(text):
        return []
    digits = lambda m: "".join(c for c in m[0] if c in "0123456789")
    ips = [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in m[0].split(".")))]
    cards = [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and passes_luhn(d)]
    phones = [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return [*_emails(text), *ips, *cards, *phones]


def _span_tags(length: int, spans: list[Span]) -> np.ndarray:
    tags = np.zeros(length, np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start] -= 1
    return tags


def _tag_spans(tags: np.ndarray) -> list[Span]:
    """Runs of one kind; a first-character tag begins a new run."""
    kinds = (tags + 1) // 2
    starts = np.flatnonzero((kinds > 0) & ((np.r_[0, kinds[:-1]] != kinds) | (tags % 2 == 1)))
    cuts = np.flatnonzero(np.r_[kinds, 0] != np.r_[0, kinds])
    ends = np.minimum(np.append(starts[1:], len(tags)), cuts[np.searchsorted(cuts, starts, "right")]) if len(starts) else starts
    return [(KINDS[kinds[s] - 1], int(s), int(e)) for s, e in zip(starts, ends, strict=True)]


def training_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Windows and tags around what the patterns find, and some without any.

    Phone numbers are shown a second time without their country code, which
    the patterns don't find.
    """
    windows, tags = [], []
    for k, text in enumerate(texts):
        versions = [text]
        if bare := re.sub(r"\+[0-9]+ (?=[(0-9])", "\0", text) if "+" in text else "":
            versions.append(bare)
        for version in versions:
            spans = pattern_spans(version)
            for mark in re.finditer("\0", version):
                if number := re.compile(r"[(0-9][ ().0-9-]+[0-9]").match(version, mark.end()):
                    spans.append(("phone", *number.span()))
            full = _span_tags(len(version), spans)
            keep = np.array([c != "\0" for c in version], bool)
            codes, full = character_codes(version)[keep], full[keep]
            middles = np.flatnonzero(full % 2 == 1).tolist() or [len(codes) * (k % 7) // 7]
            for middle in middles[:8]:
                start = max(0, middle - (7 * middle + k) % (WINDOW - 8))
                part = slice(start, start + WINDOW)
                pad = WINDOW - len(codes[part])
                windows.append(np.pad(codes[part], (0, pad), constant_values=32))
                tags.append(np.pad(full[part], (0, pad)))
    return np.array(windows).reshape(-1, WINDOW), np.array(tags).reshape(-1, WINDOW)


def training_texts(docs: DataFrame, texts: int = TRAINING_TEXTS) -> DataFrame:
    """(text): up to ``texts`` different texts in which the patterns find something, and as many others with a digit or an @.

    All texts are searched, so rare personal data is found too.  Those with the
    smallest hashes are picked; copies of a text count once.
    """
    hashed = docs.select(F.col("text").cast("string").alias("text")).where(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("text").alias("hash"))
    search = lambda rows: {"hash": rows["hash"], "found": [bool(pattern_spans(t)) for t in rows["text"]]}
    seen = saved(map_rows(hashed, search, "hash long, found boolean").distinct())
    picked = [(r["hash"],) for found in (True, False) for r in seen.where(F.col("found") == found).orderBy("hash").limit(texts).collect()]
    chosen = hashed.join(F.broadcast(docs.sparkSession.createDataFrame(picked, "hash long")), "hash", "left_semi")
    once = map_rows(chosen, lambda rows: {"text": list(dict.fromkeys(rows["text"]))}, "text string", 4096)
    return once.distinct()


def train_tagger(docs: DataFrame, texts: int = TRAINING_TEXTS) -> Tagger | None:
    """A tagger fitted on up to ``texts`` texts with personal data and as many without; None if there is no personal data."""
    picked = training_texts(docs, texts)

    def learn(rows: dict[str, list]) -> dict[str, list]:
        windows, tags = training_windows(rows["text"])
        return {"codes": windows.tolist(), "tags": tags.tolist()}

    rows = sorted(map_rows(picked, learn, "codes array<int>, tags array<int>").collect())
    windows, tags = np.array([r["codes"] for r in rows]), np.array([r["tags"] for r in rows])
    if not len(rows) or not tags.any():
        return None
    tagger = Tagger(2 * len(KINDS) + 1)
    tagger.fit(windows, tags)
    return tagger


def plausible(kind: str, found: str) -> bool:
    """Whether a tagged span holds the least that its kind needs."""
    if kind == "email":
        return "@" in found[1:-1] and not any(c.isspace() for c in found)
    n = sum(c in "0123456789" for c in found)
    least, most = {"ip": (4, 12), "card": (12, 19), "phone": (7, 15)}[kind]
    return bool(_NUMERIC.fullmatch(found)) and least <= n <= most and (kind != "ip" or found.count(".") == 3)


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """What the tagger finds in each text.

    Every span needs a digit or an @, so only windows with one of them, and
    the windows next to those, are decoded.
    """
    cut, owners = [], []
    for k, text in enumerate(texts):
        if not _TELLING.search(text):
            continue
        codes = character_codes(text)
        telling = (codes == 64) | ((codes >= 48) & (codes < 58))
        steps = np.unique(np.flatnonzero(telling) // STRIDE)
        for step in np.unique(np.concatenate([steps + d for d in (-2, -1, 0, 1)])).tolist():
            if (start := step * STRIDE) < len(codes) and step >= 0:
                part = codes[start:start + WINDOW]
                cut.append(np.pad(part, (0, WINDOW - len(part)), constant_values=32))
                owners.append((k, start))
    tags = {k: np.zeros(len(texts[k]), np.int64) for k, _ in owners}
    for first in range(0, len(cut), 1024):
        for (k, start), found in zip(owners[first:first + 1024], tagger.decode(np.array(cut[first:first + 1024])), strict=True):
            low, size = (STRIDE // 2 if start else 0), len(tags[k])
            high = min(WINDOW if start + WINDOW >= size else WINDOW - STRIDE // 2, size - start)
            if low < high:
                tags[k][start + low:start + high] = found[low:high]
    return [[s for s in _tag_spans(tags[k]) if plausible(s[0], texts[k][s[1]:s[2]])] if k in tags else [] for k in range(len(texts))]


def clear_of(spans: list[Span], taken: list[Span]) -> list[Span]:
    """Those ``spans`` that overlap none of ``taken``."""
    starts, ends = [], []
    for _, start, end in sorted(taken, key=itemgetter(1)):
        starts.append(start)
        ends.append(max(end, ends[-1]) if ends else end)
    return [s for s in spans if not (before := bisect_left(starts, s[2])) or ends[before - 1] <= s[1]]


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """(doc_id, text, base, added): spans that the patterns find, and those that only the tagger finds.

    Added spans overlap none of the others.  A null text has no spans and
    stays null; one row per row of ``docs``.  A column ``row``, if there is one,
    is passed on.
    """
    more = [c for c in docs.columns if c == "row"]
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def find(rows: dict[str, list]) -> dict[str, list]:
        texts = [t or "" for t in rows["text"]]
        base = [pattern_spans(t) for t in texts]
        tagged = tagged_spans(shared.value, texts) if shared.value else [[] for _ in texts]
        added = [clear_of(m, b) for b, m in zip(base, tagged, strict=True)]
        named = lambda found: [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in x] for x in found]
        return {"doc_id": rows["doc_id"], "text": rows["text"], "base": named(base), "added": named(added)} | {c: rows[c] for c in more}

    span = "array<struct<kind: string, start: int, end: int>>"
    schema = StructType.fromDDL(f"doc_id long, text string, base {span}, added {span}")
    picked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)
    for c in more:
        schema.add(picked.schema[c])
    return map_rows(picked, find, schema)


def masked_text(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span, or overlapping spans together, replaced by its kind in brackets."""
    if not spans:
        return text
    out, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            out += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in the texts masked by its kind; all columns and rows stay."""
    found = find_personal_data(with_row(docs), train_tagger(docs))

    def mask(rows: dict[str, list]) -> dict[str, list]:
        spans = ([tuple(s[k] for k in ("kind", "start", "end")) for s in (*b, *a)] for b, a in zip(rows["base"], rows["added"], strict=True))
        return {"row": rows["row"], "text": [masked_text(t, s) for t, s in zip(rows["text"], spans, strict=True)]}

    schema = StructType([found.schema["row"], found.schema["text"]])
    return from_row(map_rows(found, mask, schema), docs.columns)
