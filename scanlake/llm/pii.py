"""Personal data: patterns propose spans, checksums confirm them, context scores them.

find_personal_data
    One row per document with its spans (kind, start, end, score).
redact_personal_data
    The documents with every span replaced by a tag such as ``[EMAIL]``.

E-mail addresses, IP addresses, card numbers (Luhn) and international phone
numbers are always reported.  Bank accounts (IBAN, mod-97), national ids and
credentials are reported when their score, raised by words that announce
them, reaches ``min_score``.  Positions are code points, ends exclusive.

A null or empty text has no spans.  Rows with a null or repeated id are
treated one by one; other columns play no part in finding spans.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from scanlake.llm.common import id_and_text, slices

KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "credential")
BASE_KINDS = KINDS[:4]
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile("[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# What follows the first four characters is only looked at: another account can begin in it.
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?=((?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b)")
_NATIONAL = re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b")
_CREDENTIAL = re.compile(r"(?i)\b(?:token|password|passwd|secret|api[_-]?key)\s{0,3}[=:]\s{0,3}"
                         r"[\"']?([A-Za-z0-9_/+.-]{8,}+)")

#: Characters of an account number, by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}

#: Score of a confirmed span without context, and the words before it that raise the score.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8,
              "national_id": 0.3, "credential": 0.7}
CONTEXT_WORDS = {
    "email": ("mail", "contact"), "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "social", "security", "insurance"), "credential": ("login", "user"),
}
CONTEXT_BONUS, CONTEXT_REACH = 0.3, 40


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """The checksum of international bank account numbers."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def account_end(candidate: str) -> int:
    """Where the valid account number at the beginning of ``candidate`` ends; 0 without one.

    Words and numbers may follow it.  Where a country's length isn't known, all of
    ``candidate`` has to be the number.
    """
    length = IBAN_LENGTHS.get(candidate[:2])
    end = len(candidate)
    if length is not None:
        places = [i for i, c in enumerate(candidate) if c != " "]
        if len(places) < length:
            return 0
        end = places[length - 1] + 1
    whole = candidate[end:end + 1] in ("", " ")
    return end if whole and mod97(candidate[:end].replace(" ", "")) else 0


def _emails(text: str):
    # Each @ is tried once, with the whole run of address characters before
    # it, so a long run without an @ costs nothing.
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def _proposed(text: str):
    """Confirmed spans of every kind, before scoring."""
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m.group().split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() <= 37:
            digits = m.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_DIGIT.findall(m.group())) <= 15:
                yield "phone", *m.span()
    free = 0
    for m in _IBAN.finditer(text):
        length = account_end(text[m.start():m.end(1)]) if m.start() >= free else 0
        if length:
            free = m.start() + length
            yield "iban", m.start(), free
    for m in _NATIONAL.finditer(text):
        yield "national_id", *m.span()
    for m in _CREDENTIAL.finditer(text):
        if _DIGIT.search(m.group(1)):
            yield "credential", *m.span(1)


def find_spans(text: str, min_score: float = 0.5) -> list[tuple[str, int, int, float]]:
    """Spans of one text, by kind in the order of ``KINDS``, then by start."""
    out = []
    for kind, start, end in _proposed(text):
        near = text[max(0, start - CONTEXT_REACH):start].lower()
        score = BASE_SCORE[kind] + CONTEXT_BONUS * any(w in near for w in CONTEXT_WORDS[kind])
        if kind in BASE_KINDS or score >= min_score:
            out.append((kind, start, end, min(score, 1.0)))
    return out


def redact(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """``text`` with each span replaced by its kind; overlapping spans become one tag."""
    out, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_score: float = 0.5) -> DataFrame:
    """``doc_id`` and its ``spans`` for every row, found in the whole text."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                               ("end", pa.int32()), ("score", pa.float64())]))

    def find(batches):
        for batch in slices(batches):
            rows = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t, min_score)]
                    for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)],
                                             names=["doc_id", "spans"])

    return id_and_text(docs, id_col, text_col).mapInArrow(find, f"doc_id long, spans {SPAN_TYPE}")


def redact_personal_data(docs: DataFrame, text_col: str = "text",
                         min_score: float = 0.5) -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by tags; a null text stays null."""
    at = docs.columns.index(text_col)

    def clean(batches):
        for batch in slices(batches):
            texts = [t and redact(t, find_spans(t, min_score)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)
