"""Looking words up in a lexicon of any size.

The lexicon is joined on the word, so Spark chooses how to bring the two sides
together, and a word that fills much of the text is split by its skew handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_tag(words: DataFrame, lexicon: DataFrame, pos_tag: str) -> DataFrame:
    """The rows whose `word` carries one part-of-speech tag, case-sensitively."""
    return words.join(lexicon.where(F.col("pos_tag") == pos_tag).select("word"), "word", "left_semi")


def look_up_tokens(texts: DataFrame, tokens: Column, entries: DataFrame, keep: list[str],
                   others_stay: bool) -> DataFrame:
    """The `keep` columns of every text and `found`, its tokens after a look-up.

    A token that is a `word` of `entries` becomes its `value` (the lowest, if
    the word is listed repeatedly); any other stays or goes.  Order and repeats
    are kept, and a text without tokens has an empty list.  `texts` must come
    from a table scan: its rows are numbered by their place in it, so that a
    repeated task numbers them alike.
    """
    once = entries.where("word IS NOT NULL AND value IS NOT NULL").groupBy("word").agg(
        F.min("value").alias("value"))
    words = (texts.withColumn("_row", F.monotonically_increasing_id())
             .select("_row", *keep, F.posexplode_outer(tokens).alias("_at", "word")))
    value = F.coalesce("value", "word") if others_stay else F.col("value")
    # A text's tokens are still in one task here, so each is one row when shuffled.
    return (words.join(once, "word", "left").groupBy("_row", *keep)
            .agg(F.array_sort(F.collect_list(F.when(value.isNotNull(), F.struct("_at", value.alias("value")))))
                 .alias("found"))
            .select(*keep, F.col("found.value").alias("found")))
