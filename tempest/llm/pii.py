"""Personal data in texts: patterns propose, checksums confirm, context decides.

Regular expressions propose spans.  Kinds with a checksum (cards by Luhn,
IBANs by mod 97) are dropped where it fails.  Every remaining span has the
score of its kind, raised where a word that goes with the kind stands shortly
before it.  Spans of the kinds in ``ALWAYS`` are certain; the others stay from
a score of 0.5 on, and where no certain span overlaps them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tempest.llm.text import slices

ALWAYS = ("email", "ip", "card", "phone")
KINDS = (*ALWAYS, "iban", "ssn", "local_phone", "card_group")
CONTEXT_CHARS = 40
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.7, "iban": 0.9, "ssn": 0.3, "local_phone": 0.2, "card_group": 0.9}
CONTEXT_GAIN = 0.4
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|contact|write)\b", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit|debit)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank)\b", re.I),
    "ssn": re.compile(r"\b(?:ssn|social security)\b", re.I),
    "local_phone": re.compile(r"\b(?:phone|tel|call|mobile|fax)\b", re.I),
    "card_group": re.compile(r"\b(?:card|visa|mastercard|credit|debit)\b", re.I),
}

# A local part is a whole run before its "@": looked up from there, so that long runs cost one pass.
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")
# A card number written in groups; other digits, such as an expiry date, may stand beside it.
_CARD_GROUP = re.compile(r"(?<![0-9])[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])")

SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an IBAN's two check digits fit."""
    plain = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _certain(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()


def _likely(text: str) -> Iterator[tuple[str, int, int]]:
    for m in _IBAN.finditer(text):
        # An upper-case word may follow the number: the longest prefix that ends at a gap and passes counts.
        end = m.end()
        while end - m.start() >= 15 and not mod97(text[m.start() : end]):
            end = text.rfind(" ", m.start(), end)
        if end - m.start() >= 15:
            yield "iban", m.start(), end
    for m in _CARD_GROUP.finditer(text):
        if luhn(_digits(m[0])):
            yield "card_group", *m.span()
    for kind, pattern in (("ssn", _SSN), ("local_phone", _LOCAL_PHONE)):
        for m in pattern.finditer(text):
            yield kind, *m.span()


def find_spans(text: str | None) -> list[dict]:
    """Spans of personal data in code points, end exclusive, by kind as in ``KINDS``, then start."""
    if not text:
        return []

    def scored(kind: str, start: int, end: int) -> dict:
        near = CONTEXT[kind].search(text[max(0, start - CONTEXT_CHARS) : start])
        return {"kind": kind, "start": start, "end": end, "score": min(1.0, SCORES[kind] + CONTEXT_GAIN * bool(near))}

    certain = [scored(*span) for span in _certain(text)]
    # Disjoint stretches that certain spans cover, to look up what overlaps them.
    starts, ends = [], []
    for start, end in sorted((s["start"], s["end"]) for s in certain):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    more, free = [], 0
    for span in sorted((scored(*span) for span in _likely(text)), key=lambda s: (s["start"], -s["score"])):
        before = bisect_left(starts, span["end"]) - 1
        covered = before >= 0 and ends[before] > span["start"]
        if span["score"] >= 0.5 and not covered and span["start"] >= free:
            more.append(span)
            free = span["end"]
    return certain + sorted(more, key=lambda s: (KINDS.index(s["kind"]), s["start"]))


def redact(text: str | None, spans: list[dict]) -> str | None:
    """The text with each span, or each run of overlapping spans, replaced by ``<KIND>``."""
    if not spans:
        return text
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            parts += [text[done : span["start"]], f"<{span['kind'].upper()}>"]
        done = max(done, span["end"])
    return "".join(parts) + text[done:]


def with_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans", redacted: str | None = None) -> DataFrame:
    """Add the column ``spans`` with the personal data of each text, and the redacted text if named.

    A null or empty text has no spans; a null stays null when redacted.  All
    other columns stay; one called like an added column is replaced.  Rows are
    handled one by one: repeated rows give equal results, an empty table an
    empty one.
    """
    added = {spans: SPANS} | ({redacted: "string"} if redacted else {})
    keep = [c for c in docs.columns if c not in added or c == text]
    source = docs.select(*(f"`{c}`" for c in keep))
    out = [f for f in source.schema.fields if f.name not in added]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in out] + [f"`{n}` {t}" for n, t in added.items()])
    names = [f.name for f in out]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            texts = part.column(text).to_pylist()
            found = [find_spans(t) for t in texts]
            columns = [part.column(n) for n in names] + [pa.array(found, kind)]
            if redacted:
                columns.append(pa.array([redact(t, s) for t, s in zip(texts, found)], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=[*names, *added])

    return source.mapInArrow(scan, schema)
