"""Readers for the raw input tables of a table folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas
from quotelake.session import prepare


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "processed_quotes")


def payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_payloads")


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_listings")


def threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comment_threads")


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trend_snapshots")


def watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlist")


def ignore_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ignore_list")


def list_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "list_edits")
