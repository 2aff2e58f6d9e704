"""The live order topic, backed by a Kafka-compatible broker or a directory that emulates one."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    unix_micros,
)

from orderlake.functions.times import from_micros
from orderlake.schemas import MESSAGE_SCHEMA
from orderlake.sources.filesystem import Location
from orderlake.sources.scratch import materialize
from orderlake.sources.tables import stream_parquet

SETTINGS_PREFIX = "spark.orderlake.topic."

_PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"
_LOG_APPEND_TIME = 1
_ROWS_PER_TASK = 1 << 33


def _to_utc(timestamp: Column | str) -> Column:
    return from_micros(unix_micros(timestamp))


def _quote_jaas_value(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the declared message schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        _to_utc("timestamp").alias("msg_timestamp"),
        col("timestampType").alias("timestamp_type"),
    )


@dataclass(frozen=True)
class BrokerTopic:
    """A topic on a Kafka-compatible broker. Requires the ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str
    username: str = ""
    password: str | None = field(default=None, repr=False)
    login_module: str = _PLAIN_LOGIN_MODULE
    batch_limit: int = 10_000
    timeout_ms: int = 10_000

    def connection_options(self) -> dict[str, str]:
        """Return Kafka connection options, using SASL/PLAIN over TLS if a password is set."""
        config = {
            "bootstrap.servers": self.servers,
            "request.timeout.ms": str(self.timeout_ms),
        }
        if self.password is not None:
            credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
            config["security.protocol"] = "SASL_SSL"
            config["sasl.mechanism"] = "PLAIN"
            config["sasl.jaas.config"] = f"{self.login_module} required {credentials};"
        return {f"kafka.{option}": value for option, value in config.items()}

    def source_options(self) -> dict[str, str]:
        """Return source options that start at the earliest offset and fail on data loss.

        Each micro-batch is limited to ``batch_limit`` messages.
        """
        return {
            **self.connection_options(),
            "kafka.session.timeout.ms": str(self.timeout_ms),
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.batch_limit),
            "failOnDataLoss": "true",
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic's messages as a stream."""
        records = spark.readStream.load(format="kafka", **self.source_options())
        return from_kafka_records(records)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch."""
        records = spark.read.load(
            format="kafka", subscribe=self.name, **self.connection_options()
        )
        return from_kafka_records(records)

    def send(self, payloads: DataFrame) -> None:
        """Publish each ``msg_value`` as a message, with at-least-once delivery."""
        records = payloads.select(col("msg_value").alias("value"))
        records.write.save(
            format="kafka", mode="append", topic=self.name, **self.connection_options()
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. ``batch_limit`` is the maximum files per micro-batch."""

    folder: str
    name: str = "orders"
    batch_limit: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic's messages as a stream."""
        return stream_parquet(
            spark, self.folder, MESSAGE_SCHEMA, max_files_per_batch=self.batch_limit
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.folder)

    def replay(self, messages: DataFrame) -> None:
        """Append archived messages, preserving their partitions, offsets and timestamps."""
        messages.select(*MESSAGE_SCHEMA.names).write.parquet(self.folder, mode="append")

    def send(self, payloads: DataFrame) -> None:
        """Append each ``msg_value`` as a message.

        Each Spark task maps to one topic partition and continues from its last offset.
        """
        spark = payloads.sparkSession
        messages = payloads.select(
            (monotonically_increasing_id() % _ROWS_PER_TASK).alias("msg_offset"),
            spark_partition_id().alias("msg_partition"),
            lit(self.name).alias("topic"),
            lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            _to_utc(current_timestamp()).alias("msg_timestamp"),
            lit(_LOG_APPEND_TIME).alias("timestamp_type"),
        )
        if Location(spark, self.folder).names():
            max_offsets = (
                self.read(spark)
                .groupBy("msg_partition")
                .agg(F.max("msg_offset").alias("end"))
            )
            messages = messages.join(
                materialize(max_offsets), "msg_partition", "left"
            ).withColumn(
                "msg_offset", col("msg_offset") + coalesce(col("end") + 1, lit(0))
            )
        self.replay(messages)


Topic = BrokerTopic | FolderTopic


def open_topic(settings: Mapping[str, str]) -> Topic:
    """Create a ``BrokerTopic`` or ``FolderTopic`` from ``settings`` keyed by field name."""
    if ("servers" in settings) == ("folder" in settings):
        raise ValueError(
            f"set exactly one of {SETTINGS_PREFIX}servers and {SETTINGS_PREFIX}folder"
        )
    int_settings = {
        key: int(settings[key])
        for key in ("batch_limit", "timeout_ms")
        if key in settings
    }
    topic_cls = BrokerTopic if "servers" in settings else FolderTopic
    return topic_cls(**{**settings, **int_settings})


def configured_topic(spark: SparkSession) -> Topic:
    """The topic named by the session's ``spark.orderlake.topic.*`` settings."""
    return open_topic(
        {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
    )
