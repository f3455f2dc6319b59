"""Symbol lists (watchlist, ignore list) and their history.

A list version is written to a new folder and never edited in place; the history of effective edits
and automatic additions is an append-only table.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from quotelake import schemas
from quotelake.operators.common import on_max
from quotelake.sources.files import read_or_empty


def read_symbol_list(spark: SparkSession, path: str) -> DataFrame:
    """A stored list as (position, symbol); a missing list is empty."""
    return read_or_empty(spark, "parquet", path, schemas.SYMBOL_LIST)


# A list that lasts from run to run: one JSON array of strings per version, named by the time up to which it holds.
VERSION_FORMAT = "%Y%m%dT%H%M%S"
CHANGES = ("changed_at timestamp, by_scan int, number bigint, ticker string, target boolean, mentions bigint, version timestamp")


def _versions(spark: SparkSession, root: str) -> DataFrame:
    schema = StructType([StructField("value", StringType()), StructField("version", StringType())])
    return read_or_empty(spark, "text", f"{root.rstrip('/')}/list", schema, wholetext=True)


def latest_version(spark: SparkSession, root: str) -> datetime | None:
    """Up to when the newest version holds; None if the list was never written."""
    name = _versions(spark, root).agg(F.max("version")).first()[0]
    return datetime.strptime(name, VERSION_FORMAT).replace(tzinfo=timezone.utc) if name else None


def read_latest_list(spark: SparkSession, root: str) -> DataFrame:
    """The newest version as (position, symbol) in array order; a missing list is empty."""
    newest = on_max(_versions(spark, root), "version")
    rows = newest.select(F.posexplode(F.from_json("value", "array<string>")).alias("position", "symbol"))
    return rows.select(F.col("position").cast("int"), "symbol")


def write_list_file(symbols: DataFrame, root: str, until: datetime) -> None:
    """Writes a new version in a folder of its own; a version that is there already is never written again."""
    entries = F.transform(F.array_sort(F.collect_list(F.struct("position", "symbol"))), lambda x: x["symbol"])
    symbols.agg(F.to_json(entries).alias("value")).write.mode("errorifexists").text(
        f"{root.rstrip('/')}/list/version={until.year:04d}{until:%m%dT%H%M%S}")


def write_changes(changes: DataFrame, root: str, after: datetime | None, until: datetime) -> None:
    """The changes that lead from one version to the next. Of two runs that start from the same version, because the
    first was stopped, the second replaces the first one's changes."""
    start = f"{after.year:04d}{after:%m%dT%H%M%S}" if after else "start"
    changes.withColumn("version", F.lit(until)).write.mode("overwrite").parquet(f"{root.rstrip('/')}/changes/from={start}")


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, "parquet", f"{root.rstrip('/')}/changes", CHANGES)


def write_list_version(symbols: DataFrame, root: str, list_name: str) -> str:
    """Writes a new version of a list and returns its folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = f"{root.rstrip('/')}/{list_name}/version={stamp}-{uuid.uuid4().hex[:8]}"
    symbols.select(F.col("position").cast("int"), "symbol").write.mode("errorifexists").parquet(path)
    return path


def append_history(rows: DataFrame, root: str, name: str) -> str:
    path = f"{root.rstrip('/')}/history/{name}"
    rows.write.mode("append").parquet(path)
    return path
