"""Arrow and numpy helpers for work on whole columns of text inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fanpulse import session as ss

# Texts are worked on in slices of about this many bytes, which bounds a
# task's memory whatever the batch size; a longer text makes a slice alone.
SLICE_BYTES = 3 << 20

# Rows go to and from Python in batches of about this many bytes; else rows with
# long texts or sets fill a worker, and the JVM's memory outside its heap.
BATCH_BYTES = 4 << 20

# Most keys of eight bytes that are sent to every task.
BROADCAST_ROWS = 2_000_000


def column(name: str, struct: str = ""):
    """A column, or a field of a struct column, by its exact name, dots and spaces included."""
    return F.col(f"{struct}." * bool(struct) + "`" + name.replace("`", "``") + "`")


def slices(batches: Iterable[pa.RecordBatch], text: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most max_bytes of text, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(
            zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to
        # Else a worker, which serves many tasks, keeps all that its largest batch took.
        pa.default_memory_pool().release_unused()


def small_batches(spark: SparkSession) -> None:
    wanted = spark.conf.get("spark.fanpulse.batchBytes", str(BATCH_BYTES))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", wanted)


def map_texts(df: DataFrame, text: str, keep: list[str], added: str,
              make: Callable[..., list], also: list[str] | None = None,
              slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """One row per input row: `row`, a struct of the kept columns, and the added ones.

    `make` gets a slice of texts (null stays null) and returns one array per
    added column; the columns named in `also` follow as further arguments.  Keeping the input's columns in a struct means that none of
    them can clash with an added name.
    """
    small_batches(df.sparkSession)
    source = df.select(F.struct(*[column(c) for c in keep]).alias("row"), column(text).alias("text"),
                       *[column(c).alias(f"also{i}") for i, c in enumerate(also or [])])
    fields = T.StructType([source.schema["row"], *T.StructType.fromDDL(added).fields])
    names = fields.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=slice_bytes):
            made = [a if isinstance(a, pa.Array) else pa.array(a) for a in make(*part.columns[1:])]
            yield pa.RecordBatch.from_arrays([part.column("row"), *made], names=names)

    return source.mapInArrow(run, fields)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and each text's bounds in it; null is empty."""
    if not pa.types.is_large_binary(texts.type):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


class Words(NamedTuple):
    """Words of many texts: a code per word into `vocab`, and each text's bounds."""

    code: np.ndarray
    vocab: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def split_words(texts: pa.Array) -> Words:
    """Words are the runs between ASCII white space (space and \\x09 to \\x0d)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    return _encode(lists)


def split_lines(texts: pa.Array) -> Words:
    """Lines that hold at least one word, coded like words."""
    lists = pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), "\n")
    return _encode(lists, pc.ascii_trim_whitespace)


def _encode(lists: pa.Array, trim: Callable[[pa.Array], pa.Array] = lambda a: a) -> Words:
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(trim(flat)), 0)
    upto = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))]).astype(np.int64)
    offsets = lists.offsets.to_numpy()
    encoded = flat.filter(full).dictionary_encode()
    return Words(encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary.cast(pa.string()),
                 upto[offsets - offsets[0]])


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values within each pair of neighbouring bounds."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    return np.diff(np.concatenate([np.zeros(1, kind), np.cumsum(values, dtype=kind)])[bounds])


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix(a: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit integers (the finaliser of splitmix64)."""
    a = (a ^ (a >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    a = (a ^ (a >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return a ^ (a >> np.uint64(31))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and each text's bounds among them.

    A text of fewer words gives one hash of its whole sequence, and one
    without words gives none.
    """
    hashed = word_hashes(words.vocab)[words.code] if len(words.code) else np.zeros(0, np.uint64)
    runs = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(runs)])
    start = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs)
    length = np.repeat(np.minimum(words.counts, size), runs)
    out = length.astype(np.uint64)
    for k in range(size):
        if len(out):
            more = mix(out + hashed[np.minimum(start + k, len(hashed) - 1)])
            out = np.where(k < length, more, out)
    return out, bounds


def lowest(values: np.ndarray, bounds: np.ndarray, empty: int = 0) -> np.ndarray:
    """The smallest value within each pair of neighbouring bounds."""
    out = np.full(len(bounds) - 1, empty, values.dtype)
    full = np.diff(bounds) > 0
    if full.any():
        out[full] = np.minimum.reduceat(values, bounds[:-1][full])
    return out


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps then start from files that outlive a lost executor, and work
    that several of them need is done once.
    """
    spark = df.sparkSession
    small_batches(spark)
    path = ss.run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def having(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose key is in the one-column table `wanted`, null like any other value.

    Up to BROADCAST_ROWS wanted keys go to every task, so that the rows, which
    may hold long texts, stay where they are; more are joined by a shuffle.
    """
    wanted = wanted.toDF("wanted")
    if wanted.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    return df.join(wanted, F.col(key).eqNullSafe(F.col("wanted")), "left_semi")
