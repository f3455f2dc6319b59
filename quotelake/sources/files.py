"""Reading folders that may not exist yet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_or_empty(spark: SparkSession, fmt: str, path: str, schema: StructType | str, **options) -> DataFrame:
    """Reads ``path`` with ``schema``; a path that does not exist gives an empty frame of that schema.
    Any other read error is raised."""
    try:
        return spark.read.format(fmt).schema(schema).options(**options).load(path)
    except AnalysisException as exc:
        if (exc.getCondition() or "") == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def with_file_metadata(df: DataFrame, *more: str) -> DataFrame:
    """Adds uri and size_bytes of the file each row was read from, and ``more`` of its metadata."""
    from pyspark.sql import functions as F
    return df.select("*", F.col("_metadata.file_path").alias("uri"), F.col("_metadata.file_size").alias("size_bytes"), *more)
