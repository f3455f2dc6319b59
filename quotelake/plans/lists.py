"""Watchlist and ignore-list jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import tables
from quotelake.operators import lists as lst
from quotelake.session import prepare, scratch_path
from quotelake.sources.lists import append_history, read_symbol_list, write_list_version

ADDITIONS_DATE = date(2026, 3, 16)


def _stored(spark, tables_dir):
    return lst.stored_lists(*(read_symbol_list(prepare(spark), f"{tables_dir.rstrip('/')}/{name}.parquet")
                              for name in ("watchlist", "ignore_list")))


def read_symbol_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir)


def _effective(spark, tables_dir):
    return lst.effective_edits(_stored(spark, tables_dir), tables.list_edits(spark, tables_dir))


def change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = lst.change_log(_effective(spark, tables_dir))
    return log.orderBy("list_name", F.col("seq").desc())


def list_edit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies every requested edit, writes each list's new version and appends the audit log."""
    root = scratch_path(spark, "list_edits")
    stored = _stored(spark, tables_dir)
    eff = _effective(spark, tables_dir)
    eff.write.mode("overwrite").parquet(f"{root}/applied")
    eff = spark.read.parquet(f"{root}/applied")
    final = lst.final_lists(stored, eff)
    final.write.mode("overwrite").parquet(f"{root}/final")
    final = spark.read.parquet(f"{root}/final")
    for name in ("watchlist", "ignore"):
        write_list_version(final.filter(F.col("list_name") == name), root, name)
    append_history(lst.change_log(eff), root, "edit_log")
    return final


def watchlist_additions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lst.additions_on(tables.list_edits(spark, tables_dir), ADDITIONS_DATE)
