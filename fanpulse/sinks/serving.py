"""Writers for the tables that streaming jobs fill, partition by partition.

Such a table is started afresh in a new version folder, and readers take the
newest version that finished (it carries the `_SUCCESS` marker), so a failed
run leaves the previous version current.
Day-level replacement uses dynamic partition overwrite, which rewrites only
the partitions present in the new data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def has_other_versions(spark: SparkSession, root: str, name: str) -> bool:
    """Whether the table was ever started under another version than that one."""
    fs, p = _fs(spark, root)
    return fs.exists(p) and any(s.getPath().getName().startswith("v=") and s.getPath().getName() != name for s in fs.listStatus(p))


def write_note(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    stream = fs.create(p, True)
    stream.write(bytearray(text, "utf-8"))
    stream.close()


def read_note(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def next_version(spark: SparkSession, root: str) -> str:
    """A folder for the version after all that `root` holds, finished or not."""
    fs, p = _fs(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    last = max((int(n[2:].split("-")[0]) for n in names if n.startswith("v=")), default=0)
    return f"{root}/v={last + 1:014d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Newest finished version folder of a versioned table, or None."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(p)
         if s.isDirectory() and s.getPath().getName().startswith("v=")),
        reverse=True)
    for name in names:
        done = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/_SUCCESS")
        if fs.exists(done):
            return f"{root}/{name}"
    return None


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Rewrite exactly the partitions present in `df`; others are untouched.

    Rerunning with the same rows leaves the table unchanged.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))
