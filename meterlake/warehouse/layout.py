"""Table definitions and the table metadata reported by the catalog."""

import json
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from meterlake.functions.names import quoted, sql_string_literal

# File-based formats without transaction support.
PLAIN_FORMATS = ("parquet", "orc")

# File-based tables accept NOT NULL but ignore it, so column constraints are stored in this property.
_RULES_PROPERTY = "meterlake.rules"
_SUBFOLDERS_OPTION = "recursiveFileLookup"
_PARTITION_HEADER = "# col_name"


@dataclass(frozen=True)
class TableSpec:
    """The specification used to create a table.

    `columns` is a DDL schema in which NOT NULL marks the columns required on every write. On insert,
    the `identity` column gets a generated ID and the `stamped` columns default to the current
    timestamp, including for rows inserted with plain SQL.
    """

    columns: str
    comment: str | None = None
    partition_by: tuple[str, ...] = ()
    identity: str | None = None
    stamped: tuple[str, ...] = ()

    @classmethod
    def like(cls, df: DataFrame, comment: str | None = None) -> "TableSpec":
        """Build a spec from the schema of `df`, with all columns nullable."""
        return cls(df.schema.toNullable().toDDL(), comment)

    def definition(self, table_format: str) -> str:
        """Return the DDL that follows the table name in CREATE TABLE."""
        fields = StructType.fromDDL(self.columns).fields
        required_columns = [field.name for field in fields if not field.nullable]
        rules = {
            "required": required_columns,
            "identity": self.identity,
            "stamped": self.stamped,
        }
        clauses = [
            f"({', '.join(map(self._column_definition, fields))}) USING {table_format}",
            f"TBLPROPERTIES ('{_RULES_PROPERTY}' = {sql_string_literal(json.dumps(rules))})",
        ]
        if self.comment is not None:
            clauses.append(f"COMMENT {sql_string_literal(self.comment)}")
        if self.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quoted, self.partition_by))})"
            )
        elif table_format in PLAIN_FORMATS:
            clauses.append(f"OPTIONS ({_SUBFOLDERS_OPTION} 'true')")
        return " ".join(clauses)

    def _column_definition(self, field: StructField) -> str:
        default_clause = (
            " DEFAULT current_timestamp()" if field.name in self.stamped else ""
        )
        return StructType([field]).toDDL() + default_clause


@dataclass(frozen=True)
class Layout:
    """Table metadata from the catalog. Required columns are non-nullable in `schema`."""

    schema: StructType
    table_format: str
    partition_by: list[str]
    reads_subfolders: bool
    identity: str | None
    stamped: list[str]

    @classmethod
    def of(cls, spark: SparkSession, table: str) -> "Layout":
        """Read the layout of any catalog table, including one created outside this library."""
        property_rows = spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
        properties = {key.lower(): value for key, value in property_rows}
        rules = json.loads(properties.get(_RULES_PROPERTY, "{}"))
        required_columns = rules.get("required", [])
        fields = [
            StructField(
                field.name,
                field.dataType,
                field.nullable and field.name not in required_columns,
            )
            for field in spark.table(table).schema
        ]
        description = describe(spark, table)
        return cls(
            schema=StructType(fields),
            table_format=dict(description).get("Provider", "").lower(),
            partition_by=_parse_partition_columns([label for label, _ in description]),
            reads_subfolders=properties.get(f"option.{_SUBFOLDERS_OPTION}".lower())
            == "true",
            identity=rules.get("identity"),
            stamped=rules.get("stamped", []),
        )

    @property
    def is_plain(self) -> bool:
        """Whether the table is non-transactional, so a safe overwrite requires a new location."""
        return self.table_format in PLAIN_FORMATS


def describe(spark: SparkSession, table_or_partition: str) -> list[tuple[str, str]]:
    """Return DESCRIBE TABLE EXTENDED output as (label, value) pairs: columns, then metadata."""
    description_df = spark.sql(f"DESCRIBE TABLE EXTENDED {table_or_partition}")
    return [(label, value) for label, value, _ in description_df.collect()]


def _parse_partition_columns(labels: list[str]) -> list[str]:
    if _PARTITION_HEADER not in labels:
        return []
    return list(takewhile(bool, labels[labels.index(_PARTITION_HEADER) + 1 :]))
