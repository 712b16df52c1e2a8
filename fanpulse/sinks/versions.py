"""Tables that change by numbered, atomic commits.

A table is a folder.  Its rows lie in data folders that are written once and
never changed; `_log` holds one small record per version, which lists the data
folders that belong to it.  Writing a record is the only step that readers can
see, so a change shows all at once or, if it failed before, not at all.
Numbers come from the log, not from a clock: of two versions, the later commit
has the higher number, and two writers can't take the same one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG = "_log"


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, root: str) -> int:
    """The number of the newest version; 0 for a table that has none yet."""
    log = f"{root}/{LOG}"
    fs = _fs(spark, log)
    if not fs.exists(_path(spark, log)):
        return 0
    names = [s.getPath().getName() for s in fs.listStatus(_path(spark, log))]
    return max((int(n[:-len(".json")]) for n in names if n[0].isdigit() and n.endswith(".json")), default=0)


def _record(spark: SparkSession, root: str, version: int) -> dict:
    path = f"{root}/{LOG}/{version:012d}.json"
    stream = _fs(spark, path).open(_path(spark, path))
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _take_number(spark: SparkSession, root: str, version: int, record: dict) -> bool:
    """Write a version's record in one step; False if the number is taken."""
    target = _path(spark, f"{root}/{LOG}/{version:012d}.json")
    draft = _path(spark, f"{root}/{LOG}/.{uuid.uuid4().hex}")
    fs = _fs(spark, root)
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(record), "utf-8"))
    finally:
        stream.close()
    jvm = spark._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    no_overwriting = spark.sparkContext._gateway.new_array(getattr(jvm, "org.apache.hadoop.fs.Options$Rename"), 0)
    try:
        context.rename(draft, target, no_overwriting)
    except Exception:
        fs.delete(draft, False)
        if fs.exists(target):
            return False
        raise
    return True


def _commit(df: DataFrame, root: str, fmt: str | None, folders: Callable[[list[str], str], list[str]]) -> int:
    """Write the rows, then the next version's record; `folders` gives its data folders from those of the version before."""
    spark = df.sparkSession
    version = current_version(spark, root)
    fmt = fmt or (_record(spark, root, version)["format"] if version else "parquet")
    own = f"data-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").format(fmt).save(f"{root}/{own}")
    while True:
        version = current_version(spark, root)
        before = _record(spark, root, version) if version else {"folders": [], "format": fmt}
        kept = folders(before["folders"], own)
        if before["format"] != fmt and kept != [own]:
            raise ValueError(f"the table is stored as {before['format']}, not {fmt}")
        if _take_number(spark, root, version + 1, {"format": fmt, "schema": df.schema.json(), "folders": kept}):
            return version + 1


def append(df: DataFrame, root: str) -> int:
    """Add rows to the table, all at once; gives the new version's number."""
    return _commit(df, root, None, lambda before, own: [*before, own])


def publish(df: DataFrame, root: str, fmt: str | None = None, replaces: int | None = None) -> int:
    """Put `df` in place of the table's rows; gives the new version's number.

    Where `df` was made from the version `replaces`, rows appended since then
    stay.  `fmt` is any of Spark's file formats; by default the table keeps its own.
    """
    read = set(_record(df.sparkSession, root, replaces)["folders"]) if replaces else None
    return _commit(df, root, fmt, lambda before, own: [own, *([] if read is None else [f for f in before if f not in read])])


def read(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    """The newest (or the given) version, or None if the table has none."""
    version = version or current_version(spark, root)
    if not version:
        return None
    record = _record(spark, root, version)
    schema = T.StructType.fromJson(json.loads(record["schema"]))
    return spark.read.format(record["format"]).schema(schema).load([f"{root}/{f}" for f in record["folders"]])
