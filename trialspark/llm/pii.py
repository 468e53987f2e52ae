"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.llm.corpus import map_texts, named, read_documents

KINDS = ["email", "ip", "card", "phone", "iban", "ssn"]
FIXED = KINDS[:4]  # spans that count whatever stands around them
# The part of an address before the sign is read backwards from it, so that long words cost no more than short ones.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
# Digits before a start would have been taken by the match before, so starts inside a number need no look.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9]{4})")
# An account of each length, in groups of four.
IBAN = {n: re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") + r"\b") for n in range(35, 11, -1)}
# Countries by the length of their accounts.
COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD FK", 19: "MK SI", 20: "AT BA EE KZ LT LU XK MN", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL OM SO", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
LENGTH = {country: n for n, countries in COUNTRIES.items() for country in countries.split()}
SSN = re.compile(r"\b(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b")
# Words near a span that make its kind likelier.
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "server", "host"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "bank", "account", "transfer"),
    "ssn": ("ssn", "social", "security"),
}
CONTEXT_CHARACTERS = 40
# Score by kind before and with context; a span is reported from LEAST_SCORE.
SCORES = {"email": (0.9, 1.0), "ip": (0.7, 0.9), "card": (0.8, 1.0), "phone": (0.7, 0.9), "iban": (0.8, 1.0), "ssn": (0.3, 0.8)}
LEAST_SCORE = 0.5

Span = tuple[int, int, int, float]  # start, place of the kind, end, score


def luhn(digits: str) -> bool:
    """The card checksum: every second digit from the right doubled, digit sums a multiple of ten."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(int(d) * 2 - 9 * (d > "4") for d in even)) % 10 == 0


def mod_97(account: str) -> bool:
    """The bank account checksum: rotated by four and letters as numbers, the rest of 97 is one."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> list[tuple[int, int]]:
    """Start and end of every address."""
    found, free = [], 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        start = at = match.start()
        while at > free and not NOT_LOCAL.match(text, at - 1):
            at -= 1
        if at < start:
            found.append((at, match.end()))
            free = match.end()
    return found


def ibans(text: str) -> list[tuple[int, int]]:
    """Start and end of every account with a valid checksum.

    Its country tells where an account ends, as capitals or digits may follow it; for a
    country that is not listed, the longest valid account counts.
    """
    found, free = [], 0
    for match in ACCOUNT.finditer(text):
        start = match.start()
        lengths = [LENGTH[match[0][:2]]] if match[0][:2] in LENGTH else IBAN
        ends = (m.end() for n in lengths if start >= free and (m := IBAN[n].match(text, start)) and mod_97(m[0].replace(" ", "")))
        if end := next(ends, None):
            found.append((start, end))
            free = end
    return found


def spans(text: str) -> list[Span]:
    """All spans of personal data in ``text`` by start, then kind; offsets are code points."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    proposed = [("email", *span) for span in emails(text)]
    proposed += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    proposed += [("card", *m.span()) for m in CARD.finditer(text) if 14 <= len(d := digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        proposed += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(digits(m[0])) <= 15]
    proposed += [("iban", *span) for span in ibans(text)]
    proposed += [("ssn", *m.span()) for m in SSN.finditer(text)]
    found = []
    for kind, start, end in proposed:
        around = re.findall(r"[a-z]+", (text[max(start - CONTEXT_CHARACTERS, 0): start] + " " + text[end: end + CONTEXT_CHARACTERS]).lower())
        score = SCORES[kind][any(w.startswith(CONTEXT[kind]) for w in around)]
        if kind in FIXED or score >= LEAST_SCORE:
            found.append((start, KINDS.index(kind), end, score))
    return sorted(found)


def find_personal_data(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``personal_data``: spans (``kind``, ``start``, ``end``, ``score``) by start, then kind.

    Offsets are code points, ends exclusive; spans of different kinds may overlap. A null
    or empty text has none.
    """
    def run(texts: pa.Array) -> list[pa.Array]:
        rows = [[{"kind": KINDS[k], "start": a, "end": b, "score": s} for a, k, b, s in spans(t)] for t in texts.to_pylist()]
        return [pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))]

    return map_texts(docs, run, "personal_data array<struct<kind: string, start: bigint, end: bigint, score: double>>", keep)


def masked(text: str) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, kind, end, _ in spans(text):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars`` brought up to date; a null text stays null."""
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*map(named, others)).alias("row") if others else F.lit(None).alias("row"), "text", F.col("text").isNull().alias("empty"))
    made = map_texts(rows, lambda texts: [pa.array([masked(t) for t in texts.to_pylist()], pa.string())], "text string", ["row", "empty"])
    text = F.when(~F.col("empty"), F.col("text"))
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return made.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: numbers by kind, all spans, and a digest of those of the fixed kinds."""
    found = find_personal_data(read_documents(spark, folder), ["doc_id"])
    number = lambda kind: F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("personal_data", lambda s: s["kind"].isin(FIXED))
    return found.select("doc_id", *map(number, FIXED), F.sha2(spans_text(fixed).cast("binary"), 256).alias("base_sha256"), spans_text(F.col("personal_data")).alias("spans"))
