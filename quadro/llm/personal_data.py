"""Personal data in texts: patterns propose spans, validators confirm them, context adjusts.

E-mail addresses, IPv4 addresses, payment cards and phone numbers count wherever their pattern
and validator agree.  Bank accounts and social-security numbers look like many other codes, so
they also need a high enough score, to which words nearby add.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.llm.tables import small_parts

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
LEAST_SCORE = 0.6
CONTEXT_CHARS = 40

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
LEAST_IBAN_CHARS = 15
#: Characters of an account number by its country code.
IBAN_CHARS = {
    code: int(chars)
    for chars, codes in (x.split(":") for x in (
        "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV",
        "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK RO SA SE SK TN VG",
        "25:AO CV GW LY MZ PT ST", "26:DZ IR IS TR", "27:BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
        "28:AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
        "29:BR EG PS QA UA", "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU",
    ))
    for code in codes.split()
}
SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
#: What a valid span of each kind scores by itself, and the words nearby that add to it.
CONTEXT = {
    "email": (0.9, re.compile(r"(?i)\b(?:e-?mail|contact|write)\b")),
    "ip": (0.7, re.compile(r"(?i)\b(?:ip|address|host|server)\b")),
    "card": (0.8, re.compile(r"(?i)\b(?:card|visa|mastercard|credit|payment)\b")),
    "phone": (0.7, re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax)\b")),
    "iban": (0.7, re.compile(r"(?i)\b(?:iban|account|bank|transfer)\b")),
    "ssn": (0.4, re.compile(r"(?i)\b(?:ssn|social security|social-security)\b")),
}
#: Kinds that count whatever their score is.
ALWAYS = frozenset(("email", "ip", "card", "phone"))


def luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    doubled = sum(int(c) if int(c) < 5 else int(c) - 9 for c in digits[-2::-2])
    return (sum(map(int, digits[::-1])) + doubled) % 10 == 0


def mod_97(account: str) -> bool:
    """The check digits of an IBAN."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """The part before each @ reaches back over the characters it may have, to the last match."""
    over = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > over and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            over = m.end()
            yield start, over


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Words in capitals and numbers may stand around an account number, so it ends at the word border
    that its country's length asks for, or for an unknown code at the last one where its check digits agree."""
    at = 0
    while m := IBAN.search(text, at):
        at = m.start() + 1
        for border in re.finditer(r"(?= )|\Z", m[0]):
            account = m[0][: border.start()].replace(" ", "")
            if len(account) >= LEAST_IBAN_CHARS and len(account) == IBAN_CHARS.get(account[:2], len(account)) and mod_97(account):
                at = m.start() + border.start()
        if at > m.start() + 1:
            yield m.start(), at


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Valid spans of all kinds, leftmost first within each kind and without overlaps in it."""
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    for m in DIGITS.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    if "." in text:
        for m in IP.finditer(text):
            if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
                yield "ip", m.start(), m.end()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                yield "phone", m.start(), m.end()
    yield from (("iban", *span) for span in _accounts(text))
    yield from (("ssn", m.start(), m.end()) for m in SSN.finditer(text))


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by start, then by kind; places are code points."""
    found = []
    for kind, start, end in _proposed(text):
        score, words = CONTEXT[kind]
        near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
        score = min(1.0, score + 0.3 * bool(words.search(near)))
        if kind in ALWAYS or score >= LEAST_SCORE:
            found.append((kind, start, end, score))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def mask(text: str) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans share the first's."""
    out, over = [], 0
    for kind, start, end, _ in find_spans(text):
        if start >= over:
            out += [text[over:start], f"[{kind.upper()}]"]
        over = max(over, end)
    return "".join([*out, text[over:]])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end, score) for each row of ``documents`` (doc_id, text).

    A null or empty text has no spans.  Other columns are ignored; repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            spans = [
                [dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in find_spans(t.as_py() or "")]
                for t in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    texts = documents.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
    return texts.mapInArrow(run, "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint,score:double>>")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` masked; n_chars, if there, is counted anew.

    All rows and other columns stay as they are; a null text stays null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            at = batch.schema.get_field_index("text")
            texts = pa.array([None if (x := t.as_py()) is None else mask(x) for t in batch.column(at)], pa.string())
            yield batch.set_column(at, "text", texts)

    masked = documents.withColumn("text", F.col("text").cast("string"))
    masked = masked.mapInArrow(run, masked.schema)
    return masked.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else masked
