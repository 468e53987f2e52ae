"""Verbatim term normalisation.

Two spellings of a term are the same when they differ only in case, in surrounding or
repeated white space (no-break spaces included) or in composed versus decomposed accents.
Spelling still matters: 'Nausia' stays apart from 'Nausea'.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _make_nfc():
    # Built in a closure so the function travels to Python workers by value and does not
    # require this package to be installed on every executor.
    def nfc_batch(values: pd.Series) -> pd.Series:
        # Terms repeat heavily, so each distinct value in the batch is composed once; pure
        # ASCII text is already in NFC and is passed through.
        uniques = values.dropna().unique()
        mapping = {v: (v if v.isascii() else unicodedata.normalize("NFC", v)) for v in uniques}
        return values.map(mapping)

    return F.pandas_udf(nfc_batch, T.StringType())


nfc = _make_nfc()


def nfc_jvm(c: Column) -> Column:
    """Unicode NFC composition inside the JVM, through the ICU4J library that ships with Spark.

    Spark makes the call for every row, whatever condition stands around it, so count or
    group by the raw term first where that leaves fewer rows.
    """
    text = F.coalesce(c, F.lit(""))
    composed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False))
    return F.when(c.isNotNull(), composed)


def normalize_term(c: Column, jvm: bool = True) -> Column:
    """NFC-composed, white space folded to single spaces, trimmed and upper-cased.

    ``jvm=False`` composes with the Arrow-batched Python function instead (for Spark builds
    without ICU4J).
    """
    composed = nfc_jvm(c) if jvm else nfc(c)
    spaced = F.regexp_replace(composed, r"(?U)\s+", " ")
    return F.upper(F.regexp_replace(spaced, r"^ | $", ""))
