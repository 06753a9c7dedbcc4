"""Readers for operational system extracts in any format that Spark supports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.sources.schemas import TABLES, get_schema_ddl


@dataclass(frozen=True)
class Extract:
    """Location and reader configuration for one extract.

    Attributes:
        path: File or directory path; None for a source configured through ``options``, such as JDBC.
        file_format: A Spark data source name: parquet, orc, json, csv, jdbc.
        options: Reader options, such as ``header`` or the bounds of a partitioned JDBC read.
        renamed: Mapping from extract column names to table column names, where they differ.
        constants: Literal values, possibly None, for columns missing from the extract. If a system stores
            items, services and lab tests separately, set each extract's ``kind`` here.
    """

    path: str | None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    renamed: Mapping[str, str] = field(default_factory=dict)
    constants: Mapping[str, object] = field(default_factory=dict)


def read_extracts(
    spark: SparkSession, table: str, extracts: Sequence[Extract]
) -> DataFrame:
    """Read the extracts, cast them to the table's schema and return their union.

    Raises:
        ValueError: If an extract is missing a column. Filling it with nulls would hide a broken export.
    """
    return reduce(
        DataFrame.unionByName, (_read(spark, table, extract) for extract in extracts)
    )


def _read(spark: SparkSession, table: str, extract: Extract) -> DataFrame:
    df = (
        spark.read.load(extract.path, extract.file_format, **extract.options)
        .withColumnsRenamed(dict(extract.renamed))
        .withColumns({name: F.lit(value) for name, value in extract.constants.items()})
    )
    source_types = dict(df.dtypes)
    if missing := [name for name in TABLES[table] if name not in source_types]:
        raise ValueError(
            f"the {table} extract {extract.path or ''} lacks the columns {', '.join(missing)}"
        )
    target_schema = StructType.fromDDL(get_schema_ddl(table))
    return df.selectExpr(
        *(
            f"{_build_cast_expr(c.name, source_types[c.name], c.dataType.simpleString())} AS {c.name}"
            for c in target_schema
        )
    )


def _build_cast_expr(name: str, source_type: str, target_type: str) -> str:
    """Build a SQL cast that matches nested fields by name and parses JSON strings from flat sources."""
    if source_type in (target_type, "void") or "<" not in target_type:
        return f"CAST({name} AS {target_type})"
    json_expr = name if source_type == "string" else f"to_json({name})"
    return f"from_json({json_expr}, '{target_type}', map('mode', 'FAILFAST'))"
