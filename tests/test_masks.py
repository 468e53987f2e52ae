"""Masks and text dates against worked examples and a brute-force Python evaluation."""

import contextlib
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialspark.functions.masks import band, hash_text, recode, redact, shift
from trialspark.functions.textdates import is_bad_text_date, shift_text_date, text_date_layout

from .conftest import data_dir

TEXT_DATES = [
    ("28/12/99", "02/01/00"), ("1/2/20", "06/02/20"), ("25/02/00", "01/03/00"), (" 5/01/20", "10/01/20"),
    ("2020-02-25", "2020-03-01"), ("2021-02-25", "2021-03-02"), ("2020-2-5", "2020-02-10"),
    ("28-DEC-2019", "02-Jan-2020"), ("5-jan-2020", "10-Jan-2020"), ("", None), (None, None),
    ("05/01/2020", "05/01/2020"), ("05/01/20 ", "05/01/20 "), ("2020-02-30", "2020-02-30"), ("2020-03", "2020-03"),
    ("2020-03-15T10:30", "2020-03-15T10:30"), ("5-January-2020", "5-January-2020"), ("0000-01-01", "0000-01-01"),
]
UNRECOGNISED = {"05/01/2020", "05/01/20 ", "2020-02-30", "2020-03", "2020-03-15T10:30", "5-January-2020", "0000-01-01"}


@pytest.fixture(params=["true", "false"], ids=["ansi_on", "ansi_off"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_text_date_examples(spark, ansi):
    df = spark.createDataFrame([(v,) for v, _ in TEXT_DATES], "v string")
    got = {r["v"]: (r["s"], r["bad"]) for r in
           df.select("v", shift_text_date(F.col("v")).alias("s"), is_bad_text_date(F.col("v")).alias("bad")).collect()}
    for value, want in TEXT_DATES:
        assert got[value][0] == want, value
        assert got[value][1] == (value in UNRECOGNISED), value


MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
LAYOUTS = [
    (r" ?(\d{1,2})/(\d{1,2})/(\d\d)", lambda d, m, y: (int(y) + (1900 if int(y) > 68 else 2000), int(m), int(d)), "{d.day:02}/{d.month:02}/{y}"),
    (r"(\d{4})-(\d{1,2})-(\d{1,2})", lambda y, m, d: (int(y), int(m), int(d)), "{d.year:04}-{d.month:02}-{d.day:02}"),
    (r" ?(\d{1,2})-([a-z]{3})-(\d{4})", lambda d, m, y: (int(y), MONTHS.index(m.lower()) + 1, int(d)), "{d.day:02}-{mon}-{d.year:04}"),
]


def read_text_date(value):
    """The date a text names and the layout to print it in, or None."""
    for pattern, parts, layout in LAYOUTS:
        match = re.fullmatch(pattern, value, re.IGNORECASE | re.ASCII)
        with contextlib.suppress(ValueError):
            if match:
                return dt.date(*parts(*match.groups())), layout
    return None


def shifted_text(value, days=5):
    """What a text date becomes: its date moved, in its own layout; other text stays."""
    found = read_text_date(value) if value else None
    if not found:
        return value or None
    day = found[0] + dt.timedelta(days=days)
    return found[1].format(d=day, y=f"{day.year % 100:02}", mon=MONTHS[day.month - 1].capitalize())


def _generated_values():
    out, day = [], dt.date(1969, 1, 1)
    while day <= dt.date(2068, 12, 31):
        out += [day.strftime("%d/%m/%y"), f"{day.day}/{day.month}/{day.strftime('%y')}", day.strftime("%Y-%m-%d"),
                f"{day.year}-{day.month}-{day.day}", day.strftime("%d-%b-%Y"), day.strftime("%d-%b-%Y").lower(),
                f"{day.day:2d}-{day.strftime('%b-%Y')}"]
        day += dt.timedelta(days=11)
    return out + ["29/02/69", "29/02/00", "31/04/21", "2021-13-01", "31-Feb-2020", "1-Sept-2020", "12/1/2", "x"]


def test_text_dates_match_python_parser(spark):
    values = set(_generated_values())
    for name, cols in (("dm_a", ["visitdt", "rfstdtc", "rfendtc"]), ("dm_b", ["dthdt"]), ("ae_c", ["aestdtc"])):
        for folder in ("sf0.01", "odd"):
            df = spark.read.parquet(f"{data_dir(folder)}/{name}.parquet")
            for c in cols:
                values |= {r[0] for r in df.select(c).distinct().collect()}
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: r["s"] for r in df.select("v", shift_text_date(F.col("v")).alias("s")).collect()}
    wrong = [(v, got[v], shifted_text(v)) for v in values if got[v] != shifted_text(v)]
    assert not wrong, wrong[:5]


def test_layout_labels(spark):
    df = spark.createDataFrame([("05/01/20",), ("2020-1-5",), ("5-jan-2020",), ("2020-01",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(text_date_layout(F.col("v"))).collect()]
    assert got == ["dmy2", "iso", "dmon", "other", "empty", "null"]


def test_other_masks(spark, ansi):
    df = spark.createDataFrame([("abc", 0, "x", "M"), ("", 70, None, "F"), (None, 105, "y", "m"),
                                (None, -5, None, ""), (None, None, None, None)],
                               "s string, a int, n string, sex string")
    rows = df.select(hash_text(F.col("s")).alias("h"), band(F.col("a"), T.IntegerType()).alias("b"),
                     redact(F.col("n")).alias("r"), recode(F.col("sex")).alias("c")).collect()
    assert rows[0]["h"] == "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    assert [r["h"] for r in rows[1:]] == [None] * 4
    assert [r["b"] for r in rows] == ["0-9", "70-79", "100-109", "-10--1", None]
    assert [r["r"] for r in rows] == ["", None, "", None, None]
    assert [r["c"] for r in rows] == ["Male", "Female", None, None, None]


def test_band_reads_text_and_fractions(spark, ansi):
    df = spark.createDataFrame([("45.7",), (" 45",), ("UNK",), ("",), ("-5",), ("105",), (None,)], "v string")
    got = [r[0] for r in df.select(band(F.col("v"), T.StringType())).collect()]
    assert got == ["40-49", "40-49", None, None, "-10--1", "100-109", None]
    d = spark.createDataFrame([(49.9,)], "v double").select(band(F.col("v"), T.DoubleType())).collect()
    assert d[0][0] == "40-49"


def test_typed_dates_shift_and_stay_dates(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 25), dt.datetime(2020, 2, 25, 10, 30))], "d date, t timestamp")
    out = df.select(shift(F.col("d"), T.DateType()).alias("d"), shift(F.col("t"), T.TimestampType()).alias("t"))
    assert out.schema["d"].dataType == T.DateType()
    row = out.collect()[0]
    assert row["d"] == dt.date(2020, 3, 1) and row["t"] == dt.datetime(2020, 3, 1, 10, 30)


def test_term_normalisation_paths_agree(spark):
    from trialspark.functions.terms import normalize_term
    # Made-up spellings: decomposed accents, no-break and repeated spaces, mixed case.
    values = ["Céphalée", "Céphalée ", " nausea ", "Head  ache", "Nausia", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(normalize_term(F.col("v")).alias("j"), normalize_term(F.col("v"), jvm=False).alias("p")).collect()
    assert [r["j"] for r in out] == [r["p"] for r in out]
    assert [r["j"] for r in out] == ["CÉPHALÉE", "CÉPHALÉE", "NAUSEA", "HEAD ACHE", "NAUSIA", None]


def test_shift_near_calendar_ends(spark):
    df = spark.createDataFrame([("9999-12-20",), ("9999-12-30",), ("28-Dec-9999",), ("31/12/99",), ("0001-01-01",)],
                               "v string")
    got = [r[0] for r in df.select(shift_text_date(F.col("v"))).collect()]
    # Results that would leave years 1-9999 keep the original text.
    assert got == ["9999-12-25", "9999-12-30", "28-Dec-9999", "05/01/00", "0001-01-06"]
    back = [r[0] for r in df.select(shift_text_date(F.col("v"), -5)).collect()]
    assert back == ["9999-12-15", "9999-12-25", "23-Dec-9999", "26/12/99", "0001-01-01"]


def test_text_dates_match_python_parser_on_fuzzed_text(spark):
    import random
    rng = random.Random(7)
    pieces = ["0", "1", "2", "3", "9", "12", "31", "29", "02", "00", "/", "-", " ", "Jan", "jan", "FEB", "Sep",
              "May", "dec", "2020", "1999", "0001", "9999", "69", "68", "99", "T", "x"]
    values = {"".join(rng.choice(pieces) for _ in range(rng.randint(1, 6))) for _ in range(20000)}

    def python_shift(value):
        try:
            return shifted_text(value)
        except OverflowError:
            return value

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: r["s"] for r in df.select("v", shift_text_date(F.col("v")).alias("s")).collect()}
    wrong = [(v, got[v], python_shift(v)) for v in values if got[v] != python_shift(v)]
    assert not wrong, wrong[:5]
