"""The operators applied to whole tables of a folder, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quotelake.llm import (alignment, counting, exact_dedup, language, packing, parity_join, quality, secret_scan,
                           sharding, transducer, vantage, wavelet)
from quotelake.session import scratch_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one."""
    vectors = table(spark, tables_dir, "embeddings")
    return vantage.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5, relax=1.0)


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents, written as wavelet-matrix shards and read back from them."""
    path = scratch_path(spark, "token-shards")
    wavelet.write_token_shards(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2, path)
    return wavelet.read_token_shards(spark.read.schema(wavelet.SHARD_SCHEMA).parquet(path))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_groups(table(spark, tables_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of all documents, decoded again."""
    return transducer.piece_digests(table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document."""
    return quality.score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_scan.span_digests(secret_scan.scan_secrets(table(spark, tables_dir, "documents")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=1024)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return counting.count_tokens(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=512)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents connected by near-equal texts."""
    return parity_join.similar_components(table(spark, tables_dir, "documents"))


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 24 shards of equal mixture."""
    return sharding.interleaved_shards(table(spark, tables_dir, "documents"), shards=24)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return alignment.alignment_figures(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                       tokenizer_file("piece_bpe_32k.model"))


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return language.identify_languages(table(spark, tables_dir, "documents"))
