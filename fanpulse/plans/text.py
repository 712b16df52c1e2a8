"""Text preparation jobs over the labelled training posts.

One row out per row in.  Most are projections of column expressions; those that
need the lexicon join it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.functions import text as tx
from fanpulse.operators.words import look_up_tokens
from fanpulse.sources import tables as tb


def stop_word_list() -> list[str]:
    from fanpulse.models.sentiment import default_stop_words
    return default_stop_words()


def remove_stop_words_expr(tokens, stop_words: list[str]):
    lowered = sorted({w.lower() for w in stop_words})
    return F.filter(tokens, lambda t: ~F.lower(t).isin(lowered))


def strip_markup(spark: SparkSession, base: str) -> DataFrame:
    t = tb.training_tweets(spark, base)
    return t.select("NewIndex", tx.strip_markup("SentimentText").alias("stripped"))


def tokenize_letters(spark: SparkSession, base: str) -> DataFrame:
    t = tb.training_tweets(spark, base)
    return t.select("NewIndex", tx.letter_tokens("SentimentText").alias("tokens"))


def tokenize_posts(spark: SparkSession, base: str) -> DataFrame:
    t = tb.training_tweets(spark, base)
    return t.select("NewIndex", tx.post_tokens("SentimentText").alias("tokens"))


def remove_stop_words(spark: SparkSession, base: str,
                      stop_words: list[str] | None = None) -> DataFrame:
    t = tb.training_tweets(spark, base)
    words = stop_words if stop_words is not None else stop_word_list()
    return t.select("NewIndex", remove_stop_words_expr(tx.post_tokens("SentimentText"),
                                                       words).alias("filtered"))


def noun_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Singular common nouns (lexicon tag NN) among the word runs of stripped text."""
    nouns = tb.lexicon(spark, base).where("pos_tag = 'NN'").select("word", F.col("word").alias("value"))
    runs = tx.word_runs(tx.strip_markup("SentimentText"))
    return look_up_tokens(tb.read_table(spark, base, "training_tweets"), runs, nouns, ["NewIndex"],
                          others_stay=False).withColumnRenamed("found", "nouns")


def stem_texts(spark: SparkSession, base: str,
               stop_words: list[str] | None = None) -> DataFrame:
    """Letter tokens minus stop words, each replaced by its lexicon stem, rejoined."""
    stems = tb.lexicon(spark, base).select("word", F.col("stem").alias("value"))
    words = stop_words if stop_words is not None else stop_word_list()
    kept = remove_stop_words_expr(tx.letter_tokens("SentimentText"), words)
    stemmed = look_up_tokens(tb.read_table(spark, base, "training_tweets"), kept, stems, ["NewIndex"],
                             others_stay=True)
    return (stemmed.select("NewIndex", F.array_join("found", " ").alias("normalised"))
            .withColumn("length", F.length("normalised").cast("int")))


# ------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views) for the tokenizers.

_STRIP_SQL = ("array_to_string(list_filter(regexp_split_to_array(SentimentText, "
              "'[\\t-\\r\\x{1c}-\\x{20}\\x{85}\\p{Z}]+'), "
              "lambda t: t <> '' AND NOT starts_with(t, '@') AND NOT starts_with(t, '#') "
              "AND t <> 'RT'), ' ')")

STRIP_MARKUP_SQL = f"SELECT NewIndex, {_STRIP_SQL} AS stripped FROM training_tweets"

TOKENIZE_LETTERS_SQL = """
SELECT NewIndex,
       coalesce(list_transform(regexp_extract_all(SentimentText, '[a-zA-Z]+'), lambda w: lower(w)),
                []) AS tokens
FROM training_tweets
"""

TOKENIZE_POSTS_SQL = f"""
SELECT NewIndex,
       coalesce(list_transform(regexp_extract_all({_STRIP_SQL}, '[a-zA-Z]+'), lambda w: lower(w)),
                []) AS tokens
FROM training_tweets
"""

NOUN_MENTIONS_SQL = f"""
WITH nn AS (SELECT list(word) AS words FROM lexicon WHERE pos_tag = 'NN')
SELECT NewIndex,
       coalesce(list_filter(regexp_extract_all({_STRIP_SQL}, '[\\p{{L}}\\p{{N}}_]+'),
                            lambda w: list_contains(nn.words, w)), []) AS nouns
FROM training_tweets, nn
"""

# Spark's standard English stop-word list (StopWordsRemover's default), in its
# own order; the SQL below states the stop-word rule with it.
ENGLISH_STOP_WORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself
she her hers herself it its itself they them their theirs themselves what which who whom this
that these those am is are was were be been being have has had having do does did doing a an
the and but if or because as until while of at by for with about against between into through
during before after above below to from up down in out on off over under again further then
once here there when where why how all any both each few more most other some such no nor not
only own same so than too very s t can will just don should now i'll you'll he'll she'll we'll
they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've
you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't
wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's
there's what's when's where's who's why's would
""".split()

_STOP_WORDS_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

REMOVE_STOP_WORDS_SQL = f"""
SELECT NewIndex, list_filter(tokens, lambda t: NOT list_contains({_STOP_WORDS_SQL}, lower(t))) AS filtered
FROM ({TOKENIZE_POSTS_SQL})
"""

STEM_TEXTS_SQL = f"""
WITH toks AS (
  SELECT NewIndex, list_filter(tokens, lambda t: NOT list_contains({_STOP_WORDS_SQL}, lower(t))) AS kept
  FROM ({TOKENIZE_LETTERS_SQL})),
u AS (SELECT NewIndex, unnest(kept) AS w, generate_subscripts(kept, 1) AS pos FROM toks),
s AS (SELECT u.NewIndex, string_agg(coalesce(l.stem, u.w), ' ' ORDER BY u.pos) AS normalised
      FROM u LEFT JOIN lexicon l ON l.word = u.w GROUP BY u.NewIndex)
SELECT t.NewIndex, coalesce(s.normalised, '') AS normalised,
       CAST(length(coalesce(s.normalised, '')) AS INTEGER) AS length
FROM toks t LEFT JOIN s USING (NewIndex)
"""
