"""The raw and processed quote stores.

- Raw: JSON quotes under ``date=yyyy-MM-dd/hour=HH`` of the fetch time, appended.
- Processed: Parquet under ``year=/month=/day=`` of the processing date, appended, with
  microsecond timestamps. Writers differ (one omits pipeline_version); scans use one schema.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from quotelake import schemas
from quotelake.functions.timeparts import iso_micros
from quotelake.session import sql_conf
from quotelake.settings import DEFAULT
from quotelake.sources.files import read_or_empty

RAW_COLUMNS = [f.name for f in schemas.RAW_QUOTE.fields]
PROCESSED_COLUMNS = [f.name for f in schemas.PROCESSED_QUOTE.fields]
MICROS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def raw_quotes(valid: DataFrame, source: str = DEFAULT.source) -> DataFrame:
    """Accepted quotes in the raw shape, with their date and hour partition values."""
    ts = F.col("fetched_at")
    return valid.select(
        "fetch_id", "symbol", iso_micros(ts).alias("timestamp"), "price", "volume", "open", "high", "low",
        "previous_close", "change", "change_percent", F.lit(source).alias("source"),
        F.date_format(ts, "yyyy-MM-dd").alias("date"), F.date_format(ts, "HH").alias("hour"))


def write_raw_quotes(raw: DataFrame, path: str) -> None:
    raw.hint("rebalance", "date", "hour").write.mode("append").partitionBy("date", "hour").json(path)


def read_raw_quotes(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, "json", path, schemas.RAW_QUOTE_STORE)


def with_store_partitions(quotes: DataFrame) -> DataFrame:
    d = F.col("ingestion_date")
    return quotes.withColumns({
        "year": F.date_format(d, "yyyy"), "month": F.date_format(d, "MM"), "day": F.date_format(d, "dd")})


def write_quotes(quotes: DataFrame, path: str, files_per_day: int | None = None) -> None:
    """Appends quotes under year=/month=/day= of ingestion_date with microsecond timestamps.

    Rows are rebalanced on the partition columns first, so each day gets few files; adaptive
    execution splits a day that is too large for one task. ``files_per_day`` instead spreads
    each day over exactly that many files (hash of symbol and time).
    """
    df = with_store_partitions(quotes)
    if files_per_day:
        salt = F.pmod(F.xxhash64("symbol", "timestamp"), F.lit(files_per_day))
        df = df.repartition("year", "month", "day", salt)
    else:
        df = df.hint("rebalance", "year", "month", "day")
    with sql_conf(quotes.sparkSession, MICROS):
        df.write.mode("append").partitionBy("year", "month", "day").parquet(path)


def scan_quotes(spark: SparkSession, path: str, with_fetch_id: bool = False, **options) -> DataFrame:
    """Every stored quote with year, month and day as text. Files without pipeline_version give
    NULL there; a missing store gives no rows. ``with_fetch_id`` adds the fetch identity that the
    ingest writer stores (NULL for quotes written without one)."""
    schema = schemas.PROCESSED_QUOTE_STORE
    if with_fetch_id:
        schema = StructType([StructField("fetch_id", LongType())] + schema.fields)
    return read_or_empty(spark, "parquet", path, schema, **options)


def normalized_file(content: bytes, schema: pa.Schema) -> pa.Table:
    """The rows of one Parquet file in the given schema. Timestamps stored as nanoseconds are floored to microseconds,
    toward earlier time also before 1970; a missing column is null."""
    stored = pq.ParquetFile(io.BytesIO(content), coerce_int96_timestamp_unit="us").read()
    columns = []
    for field in schema:
        if field.name not in stored.column_names:
            columns.append(pa.nulls(stored.num_rows, field.type))
            continue
        column = stored.column(field.name)
        if pa.types.is_timestamp(column.type) and column.type.unit == "ns":
            nanos = column.cast(pa.int64())
            below = pc.if_else(pc.less(nanos, 0), 999, 0)  # division cuts toward zero
            column = pc.divide(pc.subtract(nanos, below), 1000).cast(pa.timestamp("us", tz=column.type.tz))
        columns.append(column.cast(field.type))
    return pa.table(columns, schema=schema)


def clean_store(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Rewrites a quote store of many small files, some of them old, into a new one: microsecond timestamps, one
    schema, each distinct row once and few files a day. The old store stays as it is.

    Tasks read the files: a file's footer says which timestamps it holds, and a file that can't be
    read doesn't stop the rest. Returns the report, one row per file: path, rows, converted (it held nanoseconds) and
    error. Running it on its own result changes nothing.
    """
    names = [f.name for f in schemas.PROCESSED_QUOTE.fields]
    target = to_arrow_schema(schemas.PROCESSED_QUOTE)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                error, converted = None, False
                try:
                    data = content.as_py()
                    types = pq.read_schema(io.BytesIO(data)).types
                    converted = any(pa.types.is_timestamp(t) and t.unit == "ns" for t in types)
                    rows = normalized_file(data, target)
                except (pa.ArrowException, OSError) as exc:
                    rows, error = target.empty_table(), str(exc)[:500]
                report = pa.table({"path": [path], "rows": pa.array([rows.num_rows], pa.int64()), "converted": [converted],
                                   "error": pa.array([error], pa.string())})
                nothing = lambda table, n: [pa.nulls(n, f.type) for f in table.schema]
                for columns in ([*report.columns, *nothing(rows, 1)], [*nothing(report, rows.num_rows), *rows.columns]):
                    yield from pa.table(columns, names=[*report.column_names, *names]).combine_chunks().to_batches()

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(src)
    staged = f"{dst.rstrip('/')}-read"
    quotes = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.PROCESSED_QUOTE.fields)
    (files.select("path", "content").mapInArrow(read, f"path string, rows bigint, converted boolean, error string, {quotes}")
     .write.mode("errorifexists").parquet(staged))
    found = spark.read.parquet(staged)
    write_quotes(found.filter("path is null").select(*names).distinct(), dst)
    return found.filter("path is not null").select("path", "rows", "converted", "error")


def normalize_timestamps(spark: SparkSession, src: str, dst: str,
                         schema: StructType = schemas.PROCESSED_QUOTE) -> DataFrame:
    """Rewrites Parquet whose timestamp columns are stored as nanoseconds into microsecond
    timestamps, floored toward earlier time, and returns the rewritten table.

    A folder may hold old and new files side by side: each file's own schema decides whether its
    timestamps are nanoseconds, and the two kinds are read apart.
    """
    times = [f.name for f in schema.fields if isinstance(f.dataType, TimestampType)]
    with sql_conf(spark, {"spark.sql.legacy.parquet.nanosAsLong": "true", **MICROS}):
        def nanosecond_columns(file: str) -> tuple[str, ...]:
            types = {f.name: f.dataType for f in spark.read.parquet(file).schema.fields}
            return tuple(c for c in times if isinstance(types.get(c), LongType))

        kinds: dict[tuple[str, ...], list[str]] = {}
        files = spark.read.schema(schema).parquet(src).inputFiles()
        with ThreadPoolExecutor(16) as pool:  # reads footers only
            for file, nanos in zip(files, pool.map(nanosecond_columns, files)):
                kinds.setdefault(nanos, []).append(file)
        parts = []
        for nanos, group in kinds.items():
            stored = StructType([StructField(f.name, LongType() if f.name in nanos else f.dataType) for f in schema.fields])
            # floor(ns / 1000) that is also right before 1970, where plain division rounds up.
            micros = {c: F.timestamp_micros(F.expr(f"(`{c}` - pmod(`{c}`, 1000)) div 1000")) for c in nanos}
            parts.append(spark.read.schema(stored).parquet(*group).withColumns(micros))
        whole = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
        whole.write.mode("overwrite").parquet(dst)
    return spark.read.schema(schema).parquet(dst)
