"""Reading and writing topic records.

A topic record has Kafka's columns: key and value as bytes, partition, offset
and the arrival timestamp.  The jobs read records from a Kafka topic (needs
the spark-sql-kafka connector on the cluster) or from a folder of parquet
files with the same columns, as a batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordering import first_n
from ..settings import RECORD_COLUMNS, RECORD_SCHEMA


def kafka_source_options(bootstrap_servers: str, topic: str, **extra: str) -> dict[str, str]:
    """Options that read ``topic`` from the earliest offset, with no consumer-group commits.

    Offsets that the topic no longer holds are an error, not skipped.

    Spark tracks progress in its own checkpoint, so nothing is committed to the broker.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "includeHeaders": "false",
    }
    options.update(extra)
    return options


def kafka_sink_options(bootstrap_servers: str, topic: str, **extra: str) -> dict[str, str]:
    """Options for acknowledged writes with retries; records are routed by their key."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.enable.idempotence": "true",
    }
    options.update(extra)
    return options


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over every core when its scan yields fewer splits than the cluster runs tasks.

    Parsing JSON is CPU-bound; a small dump stored in a few row groups would
    otherwise parse on a few cores.  A large input has many more splits than
    cores and is left as it is (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of topic records stored as parquet."""
    return spread(spark.read.parquet(path).select(*RECORD_COLUMNS))


# A longer list of files would weigh on the plan more than it saves.
LISTED_FILES = 1000


def early_records(spark: SparkSession, path: str, n: int) -> DataFrame:
    """Records stored as parquet, less those that arrived too late to be among the first ``n``.

    The arrival times alone tell when ``n`` records had come in, file by file.
    Files that begin later are not read, nor are the later parts of others.
    """
    stored = spark.read.parquet(path)
    files = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("records"))
    # One row per file, so this window without partitions stays small.
    held = files.withColumn("held", F.sum("records").over(Window.orderBy("last", "file")))
    bound = held.where(F.col("held") >= n).agg(F.min("last").alias("bound"))
    chosen = files.join(F.broadcast(bound), F.col("first") <= F.col("bound")).select("file", "bound").limit(LISTED_FILES + 1).collect()
    if not chosen:  # there are fewer than n records
        return stored.select(*RECORD_COLUMNS)
    early = stored.where(F.col("timestamp") <= F.lit(chosen[0]["bound"]))
    if len(chosen) <= LISTED_FILES:
        early = early.where(F.col("_metadata.file_path").isin([r["file"] for r in chosen]))
    return early.select(*RECORD_COLUMNS)


def read_first_records(spark: SparkSession, path: str, n: int) -> DataFrame:
    """The first ``n`` records by arrival (timestamp, partition, offset) of a topic stored as parquet."""
    return first_n(early_records(spark, path, n), n).select(*RECORD_COLUMNS)


def read_records_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, **extra: str) -> DataFrame:
    """Batch read of a whole Kafka topic, from the earliest to the latest offset."""
    options = kafka_source_options(bootstrap_servers, topic, endingOffsets="latest", **extra)
    return spark.read.format("kafka").options(**options).load().select(*RECORD_COLUMNS)


def stream_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of topic records arriving as parquet files in a folder."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*RECORD_COLUMNS)


def stream_records_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, **extra: str) -> DataFrame:
    """Streaming read of a Kafka topic from the earliest offset."""
    options = kafka_source_options(bootstrap_servers, topic, **extra)
    return spark.readStream.format("kafka").options(**options).load().select(*RECORD_COLUMNS)


def write_records_kafka(records: DataFrame, bootstrap_servers: str, topic: str, **extra: str) -> None:
    """Publish records (key, value) to a Kafka topic; usable on a micro-batch as well."""
    records.select("key", "value").write.format("kafka").options(**kafka_sink_options(bootstrap_servers, topic, **extra)).save()
