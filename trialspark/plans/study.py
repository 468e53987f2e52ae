"""Access to a study namespace: the six data tables, the masking rules and the column catalog."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.records import latest_by
from ..operators.rules import normalize_rules
from ..sources.catalog import collect_metadata, declared_schema, source_tables, table_columns
from ..sources.files import Namespace

DEMOGRAPHICS = ("dm_a", "dm_b", "dm_c")
ADVERSE_EVENTS = ("ae_a", "ae_b", "ae_c")
DATA_TABLES = DEMOGRAPHICS + ADVERSE_EVENTS
RULES_TABLE = "mask_rules"
# Rules for data that leaves the studies: they cover every date column, each once.
RELEASE_RULES_TABLE = "release_rules"
CATALOG_TABLE = "column_catalog"
SOURCE_SCHEMA = "newdata"

# The subject-id column of each data table.
SUBJECT_ID = {"dm_a": "usubjid", "dm_b": "usubjid", "dm_c": "USUBJID",
              "ae_a": "usubjid", "ae_b": "usubjid", "ae_c": "usubjid"}


# Columns that identify a row of each table: rows equal in them are exact copies, so
# distinct rows can be found over these columns without reading the rest.
ROW_IDENTITY = {"dm_a": ("usubjid", "updated_at"), "dm_b": ("usubjid",), "dm_c": ("USUBJID",),
                "ae_a": ("usubjid", "aeseq", "loaded_at"), "ae_b": ("usubjid", "aeseq", "loaded_at"),
                "ae_c": ("aeid",)}


class Study:
    """Tables of one source namespace, read lazily by name.

    The namespace is a folder of Parquet tables (``source_dir``) or any object with
    ``read(spark, name)`` and ``schema(spark, name)``, such as a
    :class:`~trialspark.sources.jdbc.JdbcNamespace`.  Rules and the column catalog are
    read from the namespace's ``mask_rules`` and ``column_catalog`` tables unless given.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None = None, schema: str = SOURCE_SCHEMA, *,
                 namespace=None, rules: DataFrame | None = None, catalog: DataFrame | None = None):
        if (source_dir is None) == (namespace is None):
            raise ValueError("give either source_dir or namespace")
        self.spark = spark
        self.source_dir = source_dir
        self.namespace = namespace if namespace is not None else Namespace(source_dir)
        self.schema = schema
        self._rules = rules
        self._catalog = catalog

    @classmethod
    def for_release(cls, spark: SparkSession, source_dir: str) -> Study:
        """The tables of ``source_dir`` under the rules for releasing data outside the studies."""
        return cls(spark, source_dir, rules=Namespace(source_dir).read(spark, RELEASE_RULES_TABLE))

    @property
    def has_files(self) -> bool:
        """True when tables are files (paths, file listings and streams apply)."""
        return getattr(self.namespace, "files", False)

    def table(self, name: str) -> DataFrame:
        return self.namespace.read(self.spark, name)

    def path(self, name: str) -> str:
        return self.namespace.path(name)

    @property
    def rules(self) -> DataFrame:
        return self._rules if self._rules is not None else self.table(RULES_TABLE)

    @property
    def norm_rules(self) -> DataFrame:
        return normalize_rules(self.rules)

    @property
    def catalog(self) -> DataFrame:
        return self._catalog if self._catalog is not None else self.table(CATALOG_TABLE)

    @property
    def source_tables(self) -> DataFrame:
        return source_tables(self.catalog, self.schema)

    def columns(self, tables=None) -> DataFrame:
        return table_columns(self.catalog, tables, self.schema)

    @cached_property
    def catalog_rows(self) -> list:
        """The source schema's catalog rows (metadata, collected once)."""
        return collect_metadata(self.columns())

    def declared_schema(self, table: str):
        """The table's declared Spark schema, from the catalog."""
        return declared_schema(self.catalog_rows, table, self.schema)

    @cached_property
    def source_table_names(self) -> list[str]:
        """Names of the namespace's tables (metadata, collected once)."""
        return sorted({r["table_name"] for r in self.catalog_rows})

    def latest_dm_a(self, columns=None) -> DataFrame:
        """Study A subjects, each from its most recently updated row (``usubjid`` plus ``columns``)."""
        keep = ["usubjid", *columns] if columns else None
        return latest_by(self.table("dm_a"), ["usubjid"], "updated_at", keep)

    def distinct_rows(self, table: str, columns) -> DataFrame:
        """Distinct rows of ``table`` restricted to ``columns`` plus its identity columns."""
        keep = list(dict.fromkeys([*ROW_IDENTITY[table], *columns]))
        return self.table(table).select(*keep).distinct()

    def subject_ids(self, tables=DATA_TABLES) -> DataFrame:
        """(table_name, usubjid) for every row of the given tables."""
        parts = [self.table(t).select(F.lit(t).alias("table_name"), F.col(SUBJECT_ID[t]).alias("usubjid"))
                 for t in tables]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
