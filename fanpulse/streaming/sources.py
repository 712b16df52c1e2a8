"""Streaming sources for the message topic and for landing folders.

The topic is read from Kafka in production; a folder of message files with the
same columns replays it offline.  Both give the columns msg_offset, topic,
partition, arrival_ts, key and value.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()), T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()), T.StructField("value", T.StringType()),
])


def kafka_messages(spark: SparkSession, bootstrap: str, topic: str,
                   max_offsets_per_trigger: int | None = None,
                   options: dict[str, str] | None = None) -> DataFrame:
    """The topic read through Spark's Kafka source (needs the Kafka connector).

    The offset is only unique within a topic partition, so msg_offset packs the
    partition into the high bits.
    """
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
         .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        r = r.option(k, v)
    raw = r.load()
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_offset"),
        "topic", "partition", F.col("timestamp").alias("arrival_ts"), "key",
        F.col("value").cast("string").alias("value"))


def file_messages(spark: SparkSession, path: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay message files (Parquet) as a stream, oldest file first.

    `path` may name a folder or a single file; a single file is read through a
    glob filter on its folder, since a file source watches folders.  A batch
    takes all files that have arrived, unless the caller sets a limit.
    """
    folder, glob = path.rstrip("/"), None
    if path.endswith(".parquet") and not _is_folder(spark, path):
        folder, glob = os.path.dirname(path.rstrip("/")), os.path.basename(path.rstrip("/"))
    r = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.parquet(folder)


def _is_folder(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString()


def landing_lines(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                  glob: str = "*.jsonl", relative_to: str | None = None) -> DataFrame:
    """Lines of the files under a landing folder as a stream, oldest file first.

    Each file is read whole so that line numbers are exact; a capture file is
    one slice of the topic, so it is small.  file_path is given relative to
    `relative_to` (default: the landing folder's parent).
    """
    base = qualified(spark, relative_to or os.path.dirname(root.rstrip("/")))
    files = (spark.readStream.format("text").option("wholetext", "true")
             .option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .option("latestFirst", "false")
             .options(**({"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}))
             .load(root)
             .select(F.col("_metadata.file_path").alias("_fp"),
                     F.col("_metadata.file_modification_time").alias("file_mtime"), "value"))
    rel = F.when(F.col("_fp").startswith(base + "/"),
                 F.expr(f"substring(_fp, {len(base) + 2})")).otherwise(F.col("_fp"))
    body = F.regexp_replace("value", r"\n$", "")
    return files.select(
        rel.alias("file_path"), "file_mtime",
        F.posexplode(F.split(body, "\n", -1)).alias("_pos", "line")
    ).select("file_path", (F.col("_pos") + 1).cast("int").alias("line_no"), "file_mtime", "line")
