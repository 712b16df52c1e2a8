"""Log-likelihood of whole documents under a recurrent language model of the corpus.

Word counts cover all training documents.  The most frequent words are single
outputs of the model; every other word belongs to an open group named by its
ending, which the model predicts, and counts for its share of that group.

The network's weights get a start from a sample of training documents, whose
expected number is fixed (`fit_documents`).  Then all tasks learn from all
training documents: in each of a few rounds every task goes through its share,
from the same weights, and the results are averaged for the next round.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.llm import columns as cl
from fanpulse.llm import recurrent as rn
from fanpulse.sources import tables as tb

CLOSED = 32             # groups of single words
OPEN = 64               # groups of all other words
NEARBY = 1 << 21        # words at least as frequent as one in so many tokens are known to every task
FIT_DOCUMENTS = 4000
ROUNDS = 4              # in which the training documents are dealt out
RATE = 0.004            # of learning in the first round, falling to a fourth in the last
MERGERS = 16            # tasks that add up the others' weights
SMOOTH = 0.1            # added to each word's count
SLICE = 16 << 20
END = "\n"              # the token after a document's last word; no word can equal it


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Token codes with an end after each text, bounds, and hash and open group of each code."""
    words = cl.split_words(pc.ascii_lower(texts))
    vocab = pa.concat_arrays([words.vocab, pa.array([END], words.vocab.type)])
    bounds = words.bounds + np.arange(len(words.bounds))
    code = np.full(bounds[-1], len(vocab) - 1)
    code[np.arange(len(words.code)) + words.text_of] = words.code
    data, ends = cl.text_bytes(vocab)
    last = data[ends[1:] - 1].astype(np.uint64)
    before = np.where(np.diff(ends) > 1, data[np.maximum(ends[1:] - 2, 0)], 0).astype(np.uint64)
    return code, bounds, cl.word_hashes(vocab).view(np.int64), (cl.mix(last * np.uint64(256) + before) % np.uint64(OPEN)).astype(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """(word hash, open group, n) over all texts."""

    def count(batches):
        for part in cl.slices(batches, max_bytes=SLICE):
            code, _, hashed, group = tokens_of(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashed), pa.array(group), pa.array(np.bincount(code, minlength=len(hashed)))],
                names=["word", "ending", "n"])

    return texts.select("text").mapInArrow(count, "word bigint, ending bigint, n bigint").where("n > 0").groupBy(
        "word", "ending").agg(F.sum("n").alias("n"))


class Lookup:
    """What tasks know of the vocabulary: the nearby words' counts, and the tokens of the closed ones."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        """Words by falling count."""
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.tokens = np.where(order < CLOSED * rn.GROUP, order, -1)

    def find(self, words: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The model's token and the count of each word; 0 for one that isn't nearby."""
        if not len(self.words):
            return CLOSED * rn.GROUP + ending, np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        hit = self.words[at] == words
        token = np.where(hit, self.tokens[at], -1)
        return np.where(token >= 0, token, CLOSED * rn.GROUP + ending), np.where(hit, self.counts[at], 0)


def fit_weights(sample: DataFrame, lookup: Lookup) -> rn.Model:
    """Start the network from the sampled texts, in one task."""

    def fit(batches):
        parts = [(code, bounds, lookup.find(hashed, ending)[0]) for code, bounds, hashed, ending in (
            tokens_of(part.column("text")) for part in cl.slices(batches, max_bytes=SLICE))]
        tokens = np.concatenate([np.zeros(0, np.int64), *(token[code] for code, _, token in parts)])
        lengths = np.concatenate([np.zeros(0, np.int64), *(np.diff(bounds) for _, bounds, _ in parts)])
        frequency = np.bincount(tokens, minlength=CLOSED * rn.GROUP + OPEN)
        model = rn.fit(rn.new_model(frequency, CLOSED), tokens, np.concatenate([[0], np.cumsum(lengths)]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([p.astype(np.float32).tobytes() for p in model], pa.binary()),
             pa.array([list(p.shape) for p in model], pa.list_(pa.int64())), pa.array(range(len(model)))],
            names=["weights", "shape", "place"])

    # An empty sample still gives one partition, and so the untrained model.
    rows = sample.select("text").coalesce(1).mapInArrow(fit, "weights binary, shape array<bigint>, place bigint").collect()
    rows = sorted(rows, key=lambda r: r["place"])
    if not rows:
        return rn.new_model(np.zeros(CLOSED * rn.GROUP + OPEN), CLOSED)
    return rn.Model(*(np.frombuffer(r["weights"], np.float32).reshape(r["shape"]) for r in rows))


def learn_round(texts: DataFrame, lookup: Lookup, model: rn.Model, rate: float) -> tuple[rn.Model, int]:
    """The mean of what all tasks make of the model, each from its own texts, and the number of tokens."""

    def row(weights: np.ndarray, n: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([n])], names=["weights", "n"])

    def learn(batches):
        own, n = rn.Model(*(p.copy() for p in model)), 0
        adam = rn.Adam(own)
        for part in cl.slices(batches, max_bytes=SLICE):
            code, bounds, hashed, ending = tokens_of(part.column("text"))
            tokens = lookup.find(hashed, ending)[0][code]
            for steps in rn.windows(own, tokens, bounds):
                adam.step(steps, tokens, rate)
            n += len(tokens)
        if n:
            yield row(np.concatenate([p.ravel() for p in own]).astype(np.float64) * n, n)

    def add(batches):
        total, n = np.zeros(sum(p.size for p in model)), 0
        for batch in batches:
            for weights, tokens in zip(batch.column("weights").to_pylist(), batch.column("n").to_pylist()):
                total += np.frombuffer(weights)
                n += tokens
        if n:
            yield row(total, n)

    kind = "weights binary, n bigint"
    rows = texts.select("text").mapInArrow(learn, kind).repartition(MERGERS).mapInArrow(add, kind).collect()
    n = sum(r["n"] for r in rows)
    if not n:
        return model, 0
    mean = (sum(np.frombuffer(r["weights"]) for r in rows) / n).astype(np.float32)
    ends = np.cumsum([p.size for p in model])
    return rn.Model(*(part.reshape(p.shape) for part, p in zip(np.split(mean, ends[:-1]), model))), n


def learn_all(training: DataFrame, lookup: Lookup, model: rn.Model) -> tuple[rn.Model, int]:
    """Take the model once through all training texts; also gives their number of tokens."""
    placed, seen = training.select("text", F.monotonically_increasing_id().alias("place")), 0
    for k in range(ROUNDS):
        model, n = learn_round(placed.where(F.col("place") % ROUNDS == k), lookup, model, RATE * (1 - k / ROUNDS))
        seen += n
    return model, seen


def log_likelihood(docs: DataFrame, training: DataFrame, text: str = "text", keep: list[str] | None = None,
                   fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """`row` (the kept columns), n_tokens, n_known, train_tokens, base_score and score per document.

    Tokens are the lower-cased words and one end; `n_known` of them occur in
    the training texts.  `base_score` is the log10 probability under smoothed
    word frequencies, `score` that of the model.  A null or empty text is its
    end alone.  Repeated rows are scored each by itself.
    """
    # The network reads many texts side by side, so it needs batches as large as its slices.
    docs.sparkSession.conf.set("spark.fanpulse.batchBytes", str(SLICE))
    training = training.select(cl.column(text).alias("text"))
    counts = cl.stored(count_words(training), "word-counts")
    whole = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    # There can't be more than NEARBY such words, and in a large corpus there are far fewer.
    head = counts.where(F.col("n") * NEARBY >= whole["n"]).toPandas().sort_values(
        ["n", "word"], ascending=[False, True])
    lookup = Lookup(head["word"].to_numpy(np.int64), head["n"].to_numpy(np.int64))
    singles = [int(w) for w in head["word"][:CLOSED * rn.GROUP]]
    rest = np.zeros((OPEN, 2))
    known = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    for r in known:
        rest[r["ending"]] = r["n"], r["v"]
    for ending, n in head[["ending", "n"]][:len(singles)].itertuples(index=False):
        rest[ending] -= n, 1
    share = np.log10(rest[:, 0] + SMOOTH * (rest[:, 1] + 1))

    n_training = counts.where(F.col("word") == int(cl.word_hashes(pa.array([END])).view(np.int64)[0])).select("n").first()
    part = fit_documents / max(1, n_training["n"] if n_training else 1)
    # Drawn row by row, so that copies of a text are in the sample as often as in the corpus.
    # Written first, so that all tasks share the scan and the fitting one reads the sample alone.
    model = fit_weights(cl.stored(training.where(F.rand(0) < part), "sample"), lookup)
    model, _ = learn_all(training, lookup, model)

    def score(texts: pa.Array) -> list:
        code, bounds, hashed, ending = tokens_of(texts)
        token, count = lookup.find(hashed, ending)
        log = rn.log_probabilities(model, token[code], bounds) / np.log(10)
        nearby = count > 0
        seen = np.where(nearby, np.log10(count + SMOOTH), 0.0)
        single = token < CLOSED * rn.GROUP
        inside = np.where(single, 0.0, seen - share[ending])
        far = np.flatnonzero(~nearby[code])
        of = np.searchsorted(bounds, far, side="right") - 1
        pairs, times = np.unique((of << 32) | code[far], return_counts=True)
        offsets = np.concatenate([[0], np.cumsum(np.bincount(pairs >> 32, minlength=len(texts)))]).astype(np.int32)
        n = np.diff(bounds)
        lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(v)) for v in (hashed[pairs & 0xFFFFFFFF], times)]
        return [n, cl.sums(nearby[code], bounds), cl.sums(seen[code], bounds), cl.sums(log + inside[code], bounds), *lists]

    found = cl.stored(cl.map_texts(
        docs, text, keep or docs.columns, "n_tokens bigint, near bigint, seen double, model double, "
        "words array<bigint>, times array<bigint>", score, slice_bytes=SLICE)
        .withColumn("place", F.monotonically_increasing_id()), "scored")
    docs.sparkSession.conf.unset("spark.fanpulse.batchBytes")
    # The counts of all other words come by a join on the word.
    far = (found.select("place", F.explode(F.arrays_zip("words", "times")).alias("w")).select("place", "w.words", "w.times")
           .join(counts.withColumnRenamed("word", "words").select("words", "n"), "words", "left")
           .groupBy("place").agg(
               F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more"),
               F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("rare")))
    every = float(np.log10(whole["n"] + SMOOTH * (whole["v"] + 1)))
    rare = F.coalesce("rare", F.lit(0.0))
    return found.join(far, "place", "left").select(
        "row", "n_tokens", (F.col("near") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(int(whole["n"])).cast("long").alias("train_tokens"),
        (F.col("seen") + rare - F.col("n_tokens") * every).alias("base_score"), (F.col("model") + rare).alias("score"))


def document_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Log-likelihood of every document, learnt from all but a held-out tenth."""
    docs = tb.read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    found = log_likelihood(docs.withColumn("held_out", held_out), docs.where(~held_out), keep=["doc_id", "held_out"])
    return found.select("row.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")
