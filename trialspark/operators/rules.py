"""Masking rules: normalisation, inspection, planning and application.

A rules table has one rule per row: ``rule_id`` (arrival order), ``table_name``,
``column_name`` and ``transformations`` (the mask's name).  Table names may carry a
``sdtm.`` prefix, which is removed wherever it occurs (literally, case-sensitively);
column names are lower-cased and matched to table columns ignoring case.  Rules run in
``rule_id`` order and stack: a repeated ``skew`` moves a date twice.  Unknown mask names,
columns a table lacks and tables that do not exist are skipped by the lenient job and
reported by the strict one.

Rules are metadata: the planner collects them to the driver (size-checked) and turns
each table's rules into projections of native expressions over the table's scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.masks import KNOWN_MASKS, Masks, apply_mask, bad_input, result_type
from ..sources.catalog import collect_metadata

# Schema prefix that rules may put in front of table names.
SCHEMA_PREFIX = "sdtm."


def normalize_rules(rules: DataFrame, strip: str = SCHEMA_PREFIX) -> DataFrame:
    """Remove every ``strip`` from table names (case kept) and lower-case column names."""
    return rules.select(
        "rule_id",
        F.replace(F.col("table_name"), F.lit(strip), F.lit("")).alias("table_name"),
        F.lower("column_name").alias("column_name"),
        "transformations",
    )


def group_rules(norm_rules: DataFrame) -> DataFrame:
    """Per (table, rule name): the first rule id and the columns it masks, in rule_id order."""
    ordered = F.array_sort(F.collect_list(F.struct("rule_id", "column_name")))
    return (norm_rules.groupBy("table_name", "transformations")
            .agg(F.min("rule_id").alias("first_rule_id"),
                 F.transform(ordered, lambda x: x["column_name"]).alias("columns")))


def tables_with_rules(tables: DataFrame, norm_rules: DataFrame) -> DataFrame:
    """Source tables named (exactly) by at least one rule; the rest are skipped, not copied."""
    named = norm_rules.select("table_name").distinct()
    return tables.select("table_name").distinct().join(named, "table_name", "left_semi")


def rules_for_absent_tables(norm_rules: DataFrame, tables: DataFrame) -> DataFrame:
    """Rules whose table is not a source table (case matters); they mask nothing."""
    absent = norm_rules.join(tables.select("table_name").distinct(), "table_name", "left_anti")
    return absent.select(*norm_rules.columns)


def rules_missing_columns(norm_rules: DataFrame, columns: DataFrame) -> DataFrame:
    """Rules for a source table that name a column the table lacks (compared ignoring case)."""
    tables = columns.select("table_name").distinct()
    have = columns.select("table_name", F.lower("column_name").alias("_col")).distinct()
    on_tables = norm_rules.join(tables, "table_name", "left_semi").select(*norm_rules.columns)
    cond = (on_tables["table_name"] == have["table_name"]) & (F.lower(on_tables["column_name"]) == have["_col"])
    return on_tables.join(have, cond, "left_anti").select(*norm_rules.columns)


def unknown_rule_names(rules: DataFrame) -> DataFrame:
    """Rules whose mask name is not exactly one of the known masks."""
    return rules.where(~F.col("transformations").isin(list(KNOWN_MASKS)))


def duplicate_rules(norm_rules: DataFrame) -> DataFrame:
    """(table, column, mask) triples held by more than one rule, with their ids ascending."""
    return (norm_rules.groupBy("table_name", "column_name", "transformations")
            .agg(F.array_sort(F.collect_list("rule_id")).alias("rule_ids"),
                 F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def rule_column_case_mismatches(norm_rules: DataFrame, columns: DataFrame) -> DataFrame:
    """Rules that reach a column of their table only when names are compared ignoring case."""
    cols = columns.select("table_name", F.col("column_name").alias("table_column")).distinct()
    exact = norm_rules.join(cols, (norm_rules["table_name"] == cols["table_name"])
                            & (norm_rules["column_name"] == cols["table_column"]), "left_semi")
    loose = norm_rules.join(exact.select("rule_id"), "rule_id", "left_anti")
    cond = ((loose["table_name"] == cols["table_name"]) & (loose["column_name"] == F.lower(cols["table_column"]))
            & (loose["column_name"] != cols["table_column"]))
    return loose.join(cols, cond).select("rule_id", loose["table_name"],
                                         loose["column_name"].alias("rule_column"), "table_column")


def column_mask_plan(norm_rules: DataFrame, columns: DataFrame) -> DataFrame:
    """Every catalog column with the masks that will reach it, in rule_id order."""
    known = norm_rules.where(F.col("transformations").isin(list(KNOWN_MASKS)))
    cols = columns.select("table_name", "column_name").distinct()
    cond = (cols["table_name"] == known["table_name"]) & (F.lower(cols["column_name"]) == known["column_name"])
    joined = cols.join(known, cond, "left").select(
        cols["table_name"], cols["column_name"],
        F.when(known["rule_id"].isNotNull(), F.struct(known["rule_id"], known["transformations"])).alias("_r"))
    return (joined.groupBy("table_name", "column_name")
            .agg(F.transform(F.array_sort(F.collect_list("_r")), lambda x: x["transformations"]).alias("masks"))
            .withColumn("masked", F.size("masks") > 0))


# ---------------------------------------------------------------- planning and application

@dataclass(frozen=True)
class MaskStep:
    """One rule resolved against a table: mask ``rule`` applied to ``column`` (as the table spells it)."""

    rule_id: int
    table: str
    column: str
    rule: str


@dataclass(frozen=True)
class RuleIssue:
    """A rule the lenient job skips: ``problem`` is 'unknown_rule' or 'missing_column'."""

    rule_id: int
    table: str
    column: str
    rule: str
    problem: str


def collect_rules(norm_rules: DataFrame) -> list[tuple[int, str, str, str]]:
    """Normalised rules on the driver, in rule_id order; a NULL name is an error."""
    rows = collect_metadata(norm_rules.orderBy("rule_id"))
    out = []
    for r in rows:
        if r["table_name"] is None or r["column_name"] is None or r["rule_id"] is None:
            raise ValueError(f"rule {r['rule_id']} has a NULL rule id, table or column name")
        out.append((int(r["rule_id"]), r["table_name"], r["column_name"], r["transformations"]))
    return out


def plan_table(rules: list[tuple[int, str, str, str]], table: str,
               columns: list[str]) -> tuple[list[MaskStep], list[RuleIssue]]:
    """Resolve one table's rules against its columns.

    Returns the steps to apply in rule_id order, and the rules that cannot apply.  Both
    problems are reported for a rule that has both.
    """
    by_lower: dict[str, str] = {}
    for c in columns:
        by_lower.setdefault(c.lower(), c)
    steps, issues = [], []
    for rule_id, rule_table, column, rule in rules:
        if rule_table != table:
            continue
        actual = by_lower.get(column.lower())
        if rule not in KNOWN_MASKS:
            issues.append(RuleIssue(rule_id, table, column, rule, "unknown_rule"))
        if actual is None:
            issues.append(RuleIssue(rule_id, table, column, rule, "missing_column"))
        if rule in KNOWN_MASKS and actual is not None:
            steps.append(MaskStep(rule_id, table, actual, rule))
    return steps, issues


def _layered(df: DataFrame, steps: list[MaskStep], capture_inputs: bool = False, masks: Masks | None = None):
    """Apply steps as a stack of projections, one layer per repeat on a column.

    Steps on different columns share a layer; a second step on the same column starts a
    new one.  Each masked text date references its input many times, so nesting one such
    expression in another would grow the generated code past the JVM's method size limit;
    Catalyst keeps such layers apart because their outputs are expensive to recompute.
    With ``capture_inputs`` every step that can refuse values gets a column
    ``_in_<rule_id>`` holding that step's own input.  Returns the frame and the
    (step, input column, input type) triples of the captured inputs.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    columns = list(df.columns)
    frame, pending, captured, layer_inputs = df, {}, [], []

    def flush(frame, pending, layer_inputs):
        out = [pending.get(c, F.col(c)).alias(c) for c in frame.columns]
        out += [F.col(src).alias(name) for name, src in layer_inputs]
        return frame.select(*out)

    for step in steps:
        if step.column in pending:
            frame, pending, layer_inputs = flush(frame, pending, layer_inputs), {}, []
        dtype = types[step.column]
        if capture_inputs and bad_input(step.rule, F.col(step.column), dtype) is not None:
            name = f"_in_{step.rule_id}"
            layer_inputs.append((name, step.column))
            captured.append((step, name, dtype))
        pending[step.column] = apply_mask(step.rule, F.col(step.column), dtype, masks)
        types[step.column] = result_type(step.rule, dtype)
    if pending or layer_inputs:
        frame = flush(frame, pending, layer_inputs)
    return frame, columns, captured


def apply_steps(df: DataFrame, steps: list[MaskStep], masks: Masks | None = None) -> DataFrame:
    """Apply resolved steps; rows, column order and unruled columns are kept.

    ``masks`` replaces what single rule names do.
    """
    frame, _, _ = _layered(df, steps, masks=masks)
    return frame


def bad_value_counts(df: DataFrame, steps: list[MaskStep]) -> DataFrame | None:
    """One row with ``bad_<rule_id>`` counts: rows each step's strict form would refuse.

    Each step is judged on its own input, i.e. after the earlier steps on that column.
    Everything is computed in a single aggregate over the table.  None when no step can
    refuse a value.
    """
    frame, _, captured = _layered(df, steps, capture_inputs=True)
    aggs = [F.count_if(bad_input(step.rule, F.col(name), dtype)).alias(f"bad_{step.rule_id}")
            for step, name, dtype in captured]
    return frame.agg(*aggs) if aggs else None


def apply_rules(df: DataFrame, norm_rules: DataFrame, table: str) -> DataFrame:
    """Mask ``df`` (the source table ``table``) by the rules that name it."""
    steps, _ = plan_table(collect_rules(norm_rules), table, df.columns)
    return apply_steps(df, steps)
