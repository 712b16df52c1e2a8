"""Structured Streaming jobs over the message topic.

Counting jobs keep no streaming state.  Each micro-batch is aggregated on its
own and the partial counts are written to a folder named after the batch id,
replacing it if the batch is replayed after a restart; the result is the sum
of the partials.  So a restart from the checkpoint neither loses nor doubles
a count, late posts still land in their own window, and no state store grows
with the number of windows.  Scoring jobs append through checkpointed sinks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse import session as ss
from fanpulse.functions import text as tx
from fanpulse.models import sentiment as sm
from fanpulse.operators import posts as po
from fanpulse.operators.words import with_tag
from fanpulse.plans.archive import write_raw_archive
from fanpulse.sinks import json_files as jf
from fanpulse.sinks import serving
from fanpulse.sources.tables import dealt, dealt_in_order

# Default window lengths, in seconds.
WINDOW_SECONDS = 60
TREND_WINDOW_SECONDS = 20
# The live job's batch interval and run time.
BATCH_SECONDS = 20
# Micro-batches after which a counting job merges its partial counts.
MERGE_EVERY = 100
RUN_MINUTES = 5
# Messages in one file of a capture.
CAPTURE_FILE_ROWS = 100_000


def _start(writer, checkpoint: str, available_now: bool, trigger_seconds: int | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def _run(query, available_now: bool, minutes: float | None) -> None:
    if available_now:
        query.awaitTermination()
    else:
        query.awaitTermination(int((minutes or RUN_MINUTES) * 60))
        query.stop()


def _batch_folders(spark: SparkSession, out: str) -> dict[int, str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(out)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    names = [f.getPath().getName() for f in found]
    return {int(n.split("=")[1]): f"{out}/{n}" for n in names if n.startswith("batch_id=")}


def _summed(spark: SparkSession, out: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """Counts of every batch up to one: the newest merged table and the partial counts after it."""
    merged = serving.current_version(spark, f"{out}/merged")
    done = int(merged.rsplit("=", 1)[1]) if merged else -1
    later = [path for n, path in sorted(_batch_folders(spark, out).items())
             if n > done and (upto is None or n <= upto)]
    return spark.read.parquet(*([merged] if merged else []), *later).groupBy(*keys).agg(F.sum("n").alias("n"))


def run_partial_counts(stream: DataFrame, keys: list[str], out: str, checkpoint: str,
                       available_now: bool = True, trigger_seconds: int | None = None,
                       minutes: float | None = None, merge_every: int = MERGE_EVERY,
                       prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> None:
    """Write per-batch counts by `keys` under out/batch_id=N/ (replaced on replay).

    `prepare` makes the rows to count from a batch; it may join large tables, as a stream itself can't.
    Every `merge_every` batches, the counts so far are merged into one table,
    out/merged/v=<last batch>/, so that a reader never sums more partial counts
    than that.  The running batch may be replayed and is never among them; a
    merge that did not finish is ignored and made anew.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, last = batch.sparkSession, batch_id - 1
        if batch_id and batch_id % merge_every == 0:
            target = f"{out}/merged/v={last:012d}"
            if serving.current_version(spark, f"{out}/merged") != target:
                _summed(spark, out, keys, last).write.mode("overwrite").parquet(target)
        (prepare(batch).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))

    _run(_start(stream.writeStream.foreachBatch(write), checkpoint, available_now,
                trigger_seconds), available_now, minutes)


def merged_counts(spark: SparkSession, out: str, keys: list[str], name: str) -> DataFrame:
    """The counts of every finished batch, summed."""
    return _summed(spark, out, keys).withColumnRenamed("n", name)


def _windowed(posts: DataFrame, seconds: int) -> DataFrame:
    return (posts.where(F.col("created_ts").isNotNull())
            .withColumn("_w", F.window("created_ts", f"{seconds} seconds"))
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end")).drop("_w"))


class StreamRun:
    """Folders of one streaming run: its output and its checkpoint."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.root = root or ss.run_dir(spark, f"stream/{name}")
        self.out = f"{self.root}/out"
        self.checkpoint = f"{self.root}/checkpoint"


def preview(stream: DataFrame, rows: int = 20, trigger_seconds: int | None = None):
    """Print the first rows of every micro-batch to the console; returns the query."""
    w = stream.writeStream.format("console").option("numRows", str(rows)).option(
        "truncate", "false")
    if trigger_seconds:
        w = w.trigger(processingTime=f"{trigger_seconds} seconds")
    return w.start()


# ------------------------------------------------------------- counting jobs

def live_topic_counts(spark: SparkSession, messages: DataFrame, tags: DataFrame,
                      run: StreamRun, **kw) -> DataFrame:
    def topics(batch: DataFrame) -> DataFrame:
        return po.tag_teams(po.filter_ads(po.decode_messages(batch)), tags).select(F.col("teams").alias("topic"))

    run_partial_counts(messages, ["topic"], run.out, run.checkpoint, prepare=topics, **kw)
    return merged_counts(spark, run.out, ["topic"], "counts")


def posts_per_window(spark: SparkSession, messages: DataFrame, run: StreamRun,
                     seconds: int = WINDOW_SECONDS, **kw) -> DataFrame:
    posts = _windowed(po.decode_messages(messages), seconds)
    run_partial_counts(posts, ["window_start", "window_end"], run.out, run.checkpoint, **kw)
    return merged_counts(spark, run.out, ["window_start", "window_end"], "posts")


def author_counts_per_window(spark: SparkSession, messages: DataFrame, run: StreamRun,
                             seconds: int = WINDOW_SECONDS, **kw) -> DataFrame:
    posts = _windowed(po.decode_messages(messages), seconds)
    run_partial_counts(posts, ["window_start", "screen_name"], run.out, run.checkpoint, **kw)
    return merged_counts(spark, run.out, ["window_start", "screen_name"], "posts")


def top_authors(author_counts: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest authors per window (posts desc, then name; null name last)."""
    from pyspark.sql import Window
    w = Window.partitionBy("window_start").orderBy(F.col("posts").desc(),
                                                   F.col("screen_name").asc_nulls_last())
    return (author_counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("window_start", "rank", "screen_name", "posts"))


def watched_authors(author_counts: DataFrame, threshold: int = 1,
                    prefix: str = "rm") -> DataFrame:
    """Authors above the post threshold, or whose lower-cased name starts with prefix."""
    keep = (F.col("posts") > threshold) | F.lower("screen_name").startswith(prefix)
    return author_counts.where(keep).select("window_start", "screen_name", "posts")


def word_frequency_per_window(spark: SparkSession, messages: DataFrame, run: StreamRun,
                              seconds: int = WINDOW_SECONDS, **kw) -> DataFrame:
    posts = _windowed(po.decode_messages(messages), seconds)
    words = posts.select("window_start", F.explode(tx.space_words("text")).alias("word"))
    run_partial_counts(words, ["window_start", "word"], run.out, run.checkpoint, **kw)
    return merged_counts(spark, run.out, ["window_start", "word"], "count")


def trending_nouns_per_window(spark: SparkSession, messages: DataFrame, lexicon: DataFrame,
                              run: StreamRun, seconds: int = TREND_WINDOW_SECONDS,
                              **kw) -> DataFrame:
    from pyspark.sql import Window
    posts = _windowed(po.filter_ads(po.decode_messages(messages)), seconds)
    runs = posts.select("window_start", F.explode(tx.word_runs(tx.strip_markup("text"))).alias("word"))
    mentions = with_tag(runs, lexicon, "NN")
    run_partial_counts(mentions, ["window_start", "word"], run.out, run.checkpoint, **kw)
    counts = merged_counts(spark, run.out, ["window_start", "word"], "mentions")
    w = Window.partitionBy("window_start").orderBy(F.col("mentions").desc(), F.col("word").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


# --------------------------------------------------------------- scoring jobs

def score_stream(spark: SparkSession, messages: DataFrame, tags: DataFrame, model,
                 run: StreamRun, **kw) -> DataFrame:
    """Score link-free posts of the stream with a model loaded once for the run.

    Each batch has a folder of its own, which a replay after a restart replaces.
    """
    def score_batch(batch: DataFrame, batch_id: int) -> None:
        posts = po.tag_teams(po.filter_ads(po.decode_messages(dealt(batch))), tags)
        (sm.score(model, posts).select("msg_offset", "id", "text", "teams", "prediction")
         .write.mode("overwrite").parquet(f"{run.out}/batch_id={batch_id}"))

    available_now = kw.pop("available_now", True)
    q = _start(messages.writeStream.foreachBatch(score_batch), run.checkpoint,
               available_now, kw.pop("trigger_seconds", None))
    _run(q, available_now, kw.pop("minutes", None))
    return spark.read.parquet(run.out).drop("batch_id")


LIVE_SCHEMA = ("msg_offset bigint, id bigint, screen_name string, text string, followers bigint, "
               "created_at string, created_ts timestamp, teams string, team_list array<string>, "
               "prediction double, dt date")
LIVE_COLUMNS = [c.split()[0] for c in LIVE_SCHEMA.split(", ")]


def _not_archived(rows: DataFrame, archived: DataFrame, run_tag: str) -> DataFrame:
    """The rows whose message no other run has put into the archive, which is read for their days only."""
    days = rows.agg(F.min("dt"), F.max("dt")).first()
    other = archived.where(F.col("dt").between(*map(F.lit, days)) & ~F.col("batch").startswith(run_tag))
    return rows.join(other.select("msg_offset"), "msg_offset", "left_anti")


def live_scoring_job(spark: SparkSession, messages: DataFrame, tags: DataFrame, model,
                     run: StreamRun, serving_path: str | None = None,
                     archive_path: str | None = None, raw_path: str | None = None,
                     reset: bool = False, available_now: bool = False,
                     trigger_seconds: int = BATCH_SECONDS, minutes: float = RUN_MINUTES,
                     past: DataFrame | None = None, since: str | None = None) -> DataFrame:
    """The main ingest job: archive every raw message, drop link posts, tag teams,
    score, append to the serving table and write the dated gzip archive.

    Each micro-batch is decoded once, persisted, and fanned out to the three
    sinks, all laid out as dt=<day>/batch=<run>-<id>/.  Days come from the
    data, so a batch replayed after a restart replaces exactly its own folders.
    The serving table has versions, each with a checkpoint of its own: a run
    goes on with the newest, and one with `reset` starts a new one.  The archives have none: a
    message that a run before the reset archived isn't archived again.  The model is loaded
    once by the caller and reused by every batch.

    A new version is empty, or holds the messages of the table `past` that arrived before `since`, a UTC time; it
    counts once they are all in.  The stream then leaves out what arrived before
    `since`, in later runs too, so nothing is lost or doubled at that time.
    """
    import hashlib
    root = serving_path or f"{run.root}/serving"
    archive_path = archive_path or f"{run.root}/archive"
    raw_path = raw_path or f"{run.root}/raw"
    current = serving.current_version(spark, root)
    table = serving.next_version(spark, root) if reset or current is None else current
    name = table.rsplit("/", 1)[1]
    checkpoint = f"{run.checkpoint}/{name}"
    run_tag = hashlib.sha1(checkpoint.encode()).hexdigest()[:8]
    handover = f"{root}/_since/{name}"
    again = serving.has_other_versions(spark, root, name)

    def ingest(batch: DataFrame, name: str) -> DataFrame:
        """Archive a batch, and give its scored posts."""
        decoded = (po.with_decoded(dealt_in_order(batch, "arrival_ts", "msg_offset"))
                   .select("msg_offset", "arrival_ts", "payload", "is_post", "post").persist())
        raw = decoded.select("msg_offset", "arrival_ts", "payload", "is_post",
                             F.when(F.col("is_post"), F.col("post.id")).alias("id"), F.to_date("arrival_ts").alias("dt"))
        if again and serving.exists(spark, raw_path):
            raw = _not_archived(raw, spark.read.schema("msg_offset bigint, dt date, batch string").parquet(raw_path), run_tag)
        write_raw_archive(raw, raw_path, name)
        posts = po.filter_ads(po.flatten_decoded(decoded, ["msg_offset", "arrival_ts"]))
        scored = (sm.score(model, po.tag_teams(posts, tags))
                  .withColumn("dt", F.to_date(F.coalesce("created_ts", "arrival_ts")))
                  .withColumn("batch", F.lit(name)).persist())
        dated = scored.select("msg_offset", "id", "screen_name", "text", "followers", "created_at", "teams", "prediction",
                              "arrival_ts", F.to_date("arrival_ts").alias("dt"), "batch")
        if again and serving.exists(spark, archive_path):
            dated = _not_archived(dated, spark.read.schema("msg_offset bigint, dt date, batch string").json(archive_path), run_tag)
        jf.replace_json_partitions(dated, archive_path, ["dt", "batch"])
        decoded.unpersist()
        return scored

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        scored = ingest(batch, f"{run_tag}-{batch_id:09d}")
        serving.replace_partitions(scored.select(*LIVE_COLUMNS, "batch"), table, ["dt", "batch"])
        scored.unpersist()

    if table != current:
        rows = spark.createDataFrame([], f"{LIVE_SCHEMA}, batch string")
        if since is not None:
            serving.write_note(spark, handover, str(spark.range(1).select(F.unix_micros(F.lit(since).cast("timestamp"))).first()[0]))
            if past is not None:
                rows = ingest(past.where(F.col("arrival_ts") < F.lit(since).cast("timestamp")), f"{run_tag}-past")
        rows.select(*LIVE_COLUMNS, "batch").write.partitionBy("dt", "batch").parquet(table)
    note = serving.read_note(spark, handover)
    if note:
        messages = messages.where(F.col("arrival_ts").isNull() | (F.col("arrival_ts") >= F.timestamp_micros(F.lit(int(note)))))

    q = _start(messages.writeStream.foreachBatch(per_batch), checkpoint, available_now,
               trigger_seconds)
    _run(q, available_now, minutes)
    return spark.read.schema(f"{LIVE_SCHEMA}, batch string").parquet(table).select(*LIVE_COLUMNS)


def newest_posts(table: DataFrame) -> DataFrame:
    """One row per post of the live table: its latest message."""
    shown = ["screen_name", "text", "followers", "created_at", "teams", "prediction"]
    newest = table.groupBy("id").agg(F.max("msg_offset").alias("msg_offset"),
                                     F.max_by(F.struct(*shown), "msg_offset").alias("row"))
    return newest.select("id", "msg_offset", "row.*")


def capture_lines(messages: DataFrame) -> DataFrame:
    """Each message as one line of text: offset, tab, `v`, tab and the value as received.

    A value with line breaks has `e` for `v`, and its backslashes and line breaks are escaped.
    """
    broken = F.col("value").rlike("[\r\n]")
    escaped = F.replace(F.replace(F.replace("value", F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    return messages.where("value IS NOT NULL").select(F.concat_ws(
        "\t", F.col("msg_offset").cast("string"), F.when(broken, "e").otherwise("v"),
        F.when(broken, escaped).otherwise(F.col("value"))).alias("value"))


def read_capture(spark: SparkSession, path: str) -> DataFrame:
    """(msg_offset, line) from captured text files, the values as they were received."""
    parts = F.split("value", "\t", 3)
    unescaped = F.regexp_replace(F.regexp_replace(F.regexp_replace(
        parts[2], r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"(?<!\\)((?:\\\\)*)\\r", "$1\r"), r"\\\\", r"\\")
    return spark.read.schema("value string").text(path).select(
        parts[0].cast("bigint").alias("msg_offset"), F.when(parts[1] == "e", unescaped).otherwise(parts[2]).alias("line"))


def capture_topic(spark: SparkSession, messages: DataFrame, run: StreamRun,
                  max_slices: int = 10, slice_seconds: int = 5,
                  available_now: bool = True) -> DataFrame:
    """Capture the topic into text files, one for each slice of a few seconds, one line per message.

    A slice that catches up with a long topic is cut into files of about
    `CAPTURE_FILE_ROWS` messages, each written by a task of its own.
    A replayed slice replaces its own files, and the checkpoint makes a restart
    continue after the last captured message.  The result is read back from the files.
    """
    def per_slice(batch: DataFrame, batch_id: int) -> None:
        files = max(1, math.ceil(batch.count() / CAPTURE_FILE_ROWS))
        capture_lines(batch).repartition(files).write.mode("overwrite").text(f"{run.out}/slice={batch_id}")

    q = _start(messages.writeStream.foreachBatch(per_slice), run.checkpoint, available_now,
               slice_seconds)
    if available_now:
        q.awaitTermination()
    else:
        q.awaitTermination(max_slices * slice_seconds)
        q.stop()
    return read_capture(spark, run.out)


def ingest_landing(spark: SparkSession, lines: DataFrame, run: StreamRun,
                   available_now: bool = True, trigger_seconds: int | None = None,
                   minutes: float | None = None) -> DataFrame:
    """Decode a landing-folder line stream into posts through a checkpointed file sink.

    The file sink's log and the source checkpoint together make a restart resume
    after the last finished file, with no file skipped or read twice.
    """
    posts = po.decode_posts(lines, "line", ["file_path", "line_no", "file_mtime"])
    out = posts.select("file_path", "line_no", "file_mtime", "id", "screen_name", "followers",
                       "text", "created_ts", "lang")
    q = _start(out.writeStream.format("parquet").option("path", run.out), run.checkpoint,
               available_now, trigger_seconds)
    _run(q, available_now, minutes)
    return spark.read.parquet(run.out)
