"""Audit trail of corrections: what each re-sent record changed, when, from which value to which."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .study import Study

# Tables whose records are re-sent when corrected: the columns that identify a record, and its time.
VERSIONED = {"dm_a": (("usubjid",), "updated_at"), "ae_a": (("usubjid", "aeseq"), "loaded_at"), "ae_b": (("usubjid", "aeseq"), "loaded_at")}


def plain_number(text: Column) -> Column:
    """A number's text without exponent and without zeros behind the last decimal: '1.5E-3' becomes '0.0015'.

    Text that is no number, such as 'NaN', stays as it is.
    """
    part = lambda pattern: F.regexp_extract(text, pattern, 1)
    whole, decimals = part(r"^-?(\d+)"), F.regexp_replace(part(r"\.(\d+)"), "0+$", "")
    digits = F.concat(whole, decimals)
    point = F.length(whole) + F.coalesce(part(r"E(-?\d+)$").try_cast("int"), F.lit(0))
    rest = F.substring(digits, point + 1, F.length(digits))
    number = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
              .when(point >= F.length(digits), F.rpad(digits, point, "0"))
              .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), rest)))
    return F.when(whole == "", text).otherwise(F.concat(part("^(-?)"), number))


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text that does not depend on the session: plain numbers, ISO dates, timestamps in UTC."""
    if isinstance(dtype, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return plain_number(c.cast("string"))
    return c.cast("string")


def changed_values(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """One row per value that differs from the record's version before: the keys, ``column_name``, ``changed_at``, ``old_value``, ``new_value``.

    Versions of a record (``keys``) follow each other by ``time``. NULL equals NULL. A copy
    of a row differs in nothing from the row itself, so copies need not be removed first.
    Values are compared as they are and turned into text only where they differ.
    """
    versions = Window.partitionBy(*keys).orderBy(time)
    fields = [f for f in df.schema.fields if f.name not in (*keys, time)]
    row = F.struct(*(F.col(f.name) for f in fields))
    pairs = df.select(*keys, time, row.alias("_new"), F.lag(row).over(versions).alias("_old"))
    pairs = pairs.where(F.col("_old").isNotNull() & ~F.col("_new").eqNullSafe(F.col("_old")))

    def change(field: T.StructField) -> Column:
        old, new = F.col("_old")[field.name], F.col("_new")[field.name]
        return F.when(~old.eqNullSafe(new), F.struct(F.lit(field.name).alias("column_name"), value_text(old, field.dataType).alias("old_value"),
                                                     value_text(new, field.dataType).alias("new_value")))

    changes = pairs.select(*keys, F.col(time).alias("changed_at"), F.explode(F.array(*map(change, fields))).alias("_change"))
    return changes.where("_change IS NOT NULL").select(*keys, "_change.column_name", "changed_at", "_change.old_value", "_change.new_value")


def correction_audit_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value that a re-sent subject or adverse-event record changed, with old value, new value and time."""
    study = Study(spark, source_dir)
    parts = []
    for table, (keys, time) in VERSIONED.items():
        changes = changed_values(study.table(table), keys, time)
        number = F.col("aeseq") if "aeseq" in keys else F.lit(None)
        parts.append(changes.select(F.lit(table).alias("table_name"), "usubjid", number.cast("int").alias("aeseq"),
                                    "column_name", "changed_at", "old_value", "new_value"))
    return reduce(DataFrame.unionByName, parts)


def _trail_sql(table: str, keys: str, time: str, columns: dict[str, str]) -> str:
    """SQL for one table; ``columns`` gives the text of each column's value, with {} for the value."""
    aeseq = "aeseq" if "aeseq" in keys else "CAST(NULL AS INTEGER)"
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, usubjid, {aeseq} AS aeseq, '{c}' AS column_name, {time} AS changed_at, "
        f"{text.format('old')} AS old_value, {text.format(c)} AS new_value\n"
        f"FROM (SELECT *, lag({c}) OVER v AS old, row_number() OVER v AS version FROM (SELECT DISTINCT * FROM {table}) "
        f"WINDOW v AS (PARTITION BY {keys} ORDER BY {time})) WHERE version > 1 AND old IS DISTINCT FROM {c}"
        for c, text in columns.items())


_TEXT, _NUMBER = "CAST({} AS VARCHAR)", r"regexp_replace(CAST({} AS VARCHAR), '\.0$', '')"
CORRECTION_AUDIT_TRAIL_SQL = "\nUNION ALL\n".join([
    _trail_sql("dm_a", "usubjid", "updated_at", dict.fromkeys(
        ("studyid", "siteid", "subjname", "sex", "age", "ageu", "race", "brthdt", "rfstdtc", "rfendtc", "visitdt", "arm", "armcd", "dthdt", "dthfl"), _TEXT)),
    _trail_sql("ae_a", "usubjid, aeseq", "loaded_at", dict.fromkeys(("aeterm", "aedecod", "aesev", "aestdt", "aeendt", "aedose"), _TEXT)),
    _trail_sql("ae_b", "usubjid, aeseq", "loaded_at", dict.fromkeys(("aeterm", "aeser", "aecomment"), _TEXT)
               | {"aestdt": "strftime({} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')", "aedose": _NUMBER}),
])
