"""Personal data in texts: patterns propose, checksums confirm, context decides.

Four kinds are always reported: email addresses, IPv4 addresses, payment cards (Luhn) and
international phone numbers. Weaker finds start from a low score that words nearby raise: IBANs
(mod 97), payment cards of 13 to 15 digits (Luhn) and US social security numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "iban", "short_card", "ssn"]
CONTEXT = 40  # characters on either side in which words count
REPORT = 0.6

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_NEAR = {
    "iban": (0.8, re.compile(r"iban|bank|account|konto|compte|cuenta", re.I)),
    "short_card": (0.3, re.compile(r"card|credit|visa|amex|karte|carte|tarjeta", re.I)),
    "ssn": (0.3, re.compile(r"ssn|social security|social-security", re.I)),
}


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(iban: str) -> bool:
    """The checksum of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Starting at each @ keeps the search linear in the text."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            last = found.end()
            yield start, last
        else:
            last = max(last, at + 1)
        at = text.find("@", last)


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers from left to right, each cut to its country's length, as upper-case words may follow it."""
    end = 0
    while found := _IBAN.search(text, end):
        start, end = found.span()
        used = [i for i in range(start, end) if text[i] != " "]
        length = _IBAN_LENGTHS.get(text[start : start + 2], len(used))
        if length < len(used) and text[used[length - 1] + 1] == " ":
            end = used[length - 1] + 1
        if mod_97(text[start:end].replace(" ", "")):
            yield start, end


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """All finds as (kind, start, end, score), by kind, then start."""
    out = [("email", a, b, 1.0) for a, b in emails(text)]
    parts = lambda m: [p.lstrip("0") or "0" for p in m[0].split(".")]
    out += [("ip", *m.span(), 1.0) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p) <= 255 for p in parts(m))]
    runs = [(m, _digits(m[0])) for m in _DIGITS.finditer(text) if m.end() - m.start() >= 13]
    out += [("card", *m.span(), 1.0) for m, d in runs if 16 <= len(d) <= 19 and luhn(d)]
    if "+" in text:
        out += [("phone", *m.span(), 1.0) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    weak = [("iban", a, b) for a, b in ibans(text)]
    weak += [("short_card", *m.span()) for m, d in runs if 13 <= len(d) <= 15 and luhn(d)]
    weak += [("ssn", *m.span()) for m in _SSN.finditer(text)]
    for kind, start, end in weak:
        score, near = _NEAR[kind]
        if near.search(text, max(0, start - CONTEXT), start) or near.search(text, end, end + CONTEXT):
            score = min(1.0, score + 0.5)
        if score >= REPORT:
            out.append((kind, start, end, score))
    return out


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    names = ("kind", "start", "end", "score")
    for batch in batches:
        found = [[dict(zip(names, s, strict=True)) for s in find_spans(t.as_py() or "")] for t in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array(found, kind)], ["id", "found"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every text.

    Returns one row per input row: the id and ``found``, an array of (kind, start, end, score) by
    kind, then start; positions count code points and the end is exclusive. Null text counts as
    empty and has none. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(_scan, "id long, found array<struct<kind:string,start:int,end:int,score:double>>")
    return found.withColumnRenamed("id", id_col)


def span_list(found: Column) -> Column:
    """Spans as one text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
