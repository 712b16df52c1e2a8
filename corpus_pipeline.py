"""Turn raw documents into token pieces for training a language model.

Each stage takes (spark, docs, base), where base is the folder with the other
tables, and returns the documents that go on; all but the last return the
columns that they got.  `run` writes each stage's result to the cluster's
shared folder, so that a later failure doesn't repeat earlier work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.llm import columns as cl
from fanpulse.llm.decontaminate import leaks
from fanpulse.llm.jaccard_join import similar_groups
from fanpulse.llm.pieces import MODEL, encode, load_pieces
from fanpulse.llm.quality import score_quality
from fanpulse.llm.secret_scan import scan_secrets
from fanpulse.sources import tables as tb


def drop_poor_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the documents that the quality rules, taken together, find good."""
    return score_quality(docs).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    A row goes by the hash of all its columns, so that ids may be missing or
    repeated; of rows that are equal throughout, one stays.  Columns that hold maps are hashed as JSON.
    """
    columns = [cl.column(c) for c in docs.columns]
    hashed = [F.to_json(c) if "map<" in kind else c for c, (_, kind) in zip(columns, docs.dtypes)]
    keyed = docs.select(F.struct(*columns).alias("row"), cl.column("text").alias("text"),
                        F.xxhash64(*hashed).alias("key"))
    first = cl.stored(similar_groups(keyed, "key", size=5, percent=80).where("key = component")
                      .groupBy("key").count(), "first-of-group")
    once, repeated = (cl.having(keyed.select("row", "key"), "key", first.where(n).select("key"))
                      for n in ("count = 1", "count > 1"))
    return once.union(repeated.dropDuplicates(["key"])).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that hold benchmark passages, in whatever order."""
    return leaks(docs, tb.read_table(spark, base, "benchmark")).where("size(found) = 0").select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Put a placeholder for each credential; a text's length follows."""
    new = {"text": F.col("redacted"), "n_chars": F.char_length("redacted").cast("long")}
    found = scan_secrets(docs, redacted=True)
    return found.select(*[F.when(F.size("spans") > 0, new[c]).otherwise(cl.column(c, "row")).alias(c)
                          if c in new else cl.column(c, "row") for c in docs.columns])


def cut_into_pieces(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Add `pieces`, a sampled segmentation under the vocabulary in the folder TOKENIZER_DIR; it replaces a column of that name."""
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return encode(docs, pieces).select(*[cl.column(c, "row") for c in docs.columns if c != "pieces"], "pieces")


STAGES = [
    ("quality rules", drop_poor_texts),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", hide_secrets),
    ("SentencePiece encoding", cut_into_pieces),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs = tb.read_table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = cl.stored(stage(spark, docs, base), "pipeline")
    return STAGES[-1][1](spark, docs, base)
