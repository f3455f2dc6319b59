"""Daily trending snapshot documents, one per UTC date; writing a date replaces only that date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

from quotelake import schemas
from quotelake.sources.files import read_or_empty

STORED_SNAPSHOT = StructType(
    [StructField("scan_id", LongType()), StructField("scan_timestamp", TimestampType())]
    + schemas.SNAPSHOT_JSON.fields[1:]
    + [StructField("scan_date", DateType())]
)


# Microsecond timestamps: JSON's default format keeps only milliseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_trending(docs: DataFrame, path: str) -> None:
    """Writes snapshot documents under scan_date=; dates not in ``docs`` are left as they are."""
    (docs.hint("rebalance", "scan_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("timestampFormat", TIMESTAMP_FORMAT).partitionBy("scan_date").json(path))


def read_trending(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, "json", path, STORED_SNAPSHOT, timestampFormat=TIMESTAMP_FORMAT)
