"""Quote payloads as a file stream, appended to a processed store and a reject table.

Files may come in any order, and a fetch may be redelivered at any time. The ids of all fetches seen
are therefore kept without expiry, in a store on disk, so that a copy is dropped and a new fetch never
is, however late its file comes. Both sinks are Spark's file sinks, whose commit log makes each batch land exactly once,
also when the query is restarted from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from quotelake import schemas
from quotelake.operators import ingest
from quotelake.session import DISK_STATE, prepare, sql_conf
from quotelake.sources.quotes import MICROS, with_store_partitions


def payload_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.QUOTE_PAYLOAD)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source).dropDuplicates(["fetch_id"])


def start_quote_stream(spark: SparkSession, source: str, store: str, rejects: str, checkpoint: str,
                       available_now: bool = True, files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Starts two queries over the payload folder: accepted quotes to the processed store
    (year=/month=/day=, with fetch_id) and rejects with their reason. Returns both queries."""
    prepare(spark)
    def checked() -> DataFrame:
        return ingest.classify(ingest.parse_quote_payloads(
            payload_stream(spark, source, files_per_batch)))

    accepted = with_store_partitions(ingest.enrich(ingest.accepted(checked())))
    rejected = ingest.rejects(checked())
    queries = []
    with sql_conf(spark, {**MICROS, **DISK_STATE}):
        for df, path, name, parts in ((accepted, store, "processed", ["year", "month", "day"]),
                                      (rejected, rejects, "rejects", [])):
            writer = (df.writeStream.format("parquet").outputMode("append")
                      .option("checkpointLocation", f"{checkpoint}/{name}"))
            if parts:
                writer = writer.partitionBy(*parts)
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
            queries.append(writer.start(path))
    return queries


def read_stream_store(spark: SparkSession, store: str) -> DataFrame:
    """The quotes a stream has committed to its store, as quote_ingest rows with fetch_id."""
    schema = StructType(schemas.PROCESSED_QUOTE_STORE.fields + [StructField("fetch_id", LongType())])
    rows = spark.read.schema(schema).parquet(store)
    return rows.select(*ingest.PROCESSED_COLUMNS)


def run_to_end(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

