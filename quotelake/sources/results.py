"""The three result tables: written whole, partitioned, and declared for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake import schemas
from quotelake.session import sql_conf
from quotelake.sources.files import read_or_empty
from quotelake.sources.quotes import MICROS


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def write_result(df: DataFrame, root: str, table: str, partition_by: str | None = None) -> None:
    """Replaces a whole result table, partitioned by its partition column."""
    schema, part = schemas.STORED_TABLES[table]
    part = partition_by or part
    # Rebalance: few files per partition value; adaptive execution splits a hot one.
    more = [f.name for f in schemas.MORE_STORED.get(table, ()) if f.name in df.columns]
    ordered = df.select(*[f.name for f in schema.fields], *more).hint("rebalance", part)
    with sql_conf(df.sparkSession, MICROS):
        ordered.write.mode("overwrite").partitionBy(part).parquet(table_path(root, table))


def read_result(spark: SparkSession, root: str, table: str, more: bool = False) -> DataFrame:
    """A result table with its partition column recovered from folder names and typed by the
    table's schema; empty when the table was never written. ``more`` adds the columns of ``MORE_STORED``."""
    schema, _ = schemas.STORED_TABLES[table]
    if more:
        schema = StructType(schema.fields + schemas.MORE_STORED[table].fields)
    df = read_or_empty(spark, "parquet", table_path(root, table), schema)
    return df.select(*[f.name for f in schema.fields])


def _ddl(schema, part: str) -> str:
    cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != part]
    ptype = next(f.dataType.simpleString() for f in schema.fields if f.name == part)
    return ", ".join(cols + [f"`{part}` {ptype}"])


def register_tables(spark: SparkSession, root: str, database: str = "quotelake") -> DataFrame:
    """Declares daily_stats, ml_features and volatility_metrics under ``root`` as external
    partitioned tables, discovers their partitions, and reports partitions and rows per table.
    Declaring the same root again changes nothing; another root replaces the declarations."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    parts = []
    for table, (schema, part) in schemas.RESULT_TABLES.items():
        name = f"`{database}`.`{table}`"
        location = table_path(root, table)
        if spark.catalog.tableExists(f"{database}.{table}"):
            current = (spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
                       .filter(F.col("col_name") == "Location").select("data_type").first())
            if current is None or current[0].rstrip("/").split(":", 1)[-1] != location.split(":", 1)[-1]:
                spark.sql(f"DROP TABLE {name}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema, part)}) USING parquet "
                  f"PARTITIONED BY (`{part}`) LOCATION '{location}'")
        spark.catalog.recoverPartitions(f"{database}.{table}")
        parts.append(spark.sql(
            f"SELECT '{table}' AS table_name, '{part}' AS partition_column, "
            f"COUNT(DISTINCT `{part}`) AS partitions, COUNT(*) AS row_count FROM {name}"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
