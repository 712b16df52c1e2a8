"""Operators that compare documents with each other, the language model and the token pieces."""

import collections
import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from fanpulse.llm import columns, decontaminate, jaccard_join, likelihood, pieces, recurrent, repeats, suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_groups(rows, size, percent):
    """Components over all pairs, by union-find."""
    sets = []
    for _, text in rows:
        w = lower_words(text)
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    top = list(range(len(rows)))

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                top[find(i)] = find(j)
    groups = collections.defaultdict(list)
    for i, (key, _) in enumerate(rows):
        groups[find(i)].append(key)
    lowest = {g: min((k for k in keys if k is not None), default=None) for g, keys in groups.items()}
    return collections.Counter((key, len(sets[i]), lowest[find(i)]) for i, (key, _) in enumerate(rows))


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(odd_docs, no_docs, prose_of, size, percent):
    rng = np.random.default_rng(size)
    texts = []
    for n in (4, 7, 9, 12, 14, 19, 20, 21, 30, 60, 150):
        base = prose_of(n, n).split()
        for _ in range(7):
            words = list(base)
            for _ in range(int(rng.integers(0, 3))):
                words[int(rng.integers(0, n))] = f"new{rng.integers(0, 5)}"
            texts.append(" ".join(words + ["end"] * int(rng.integers(0, 2))).upper())
    docs = odd_docs(texts)
    got = jaccard_join.similar_groups(docs, size=size, percent=percent)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert collections.Counter(map(tuple, got.collect())) == plain_groups(rows, size, percent)
    assert jaccard_join.similar_groups(no_docs).count() == 0


@pytest.mark.parametrize("n", [1500, 6000])
def test_long_texts_with_many_common_lists_meet_about_once(spark, n):
    """The second text is linked with the first; the third shares half of it, and so many lists, but is not."""
    first = [f"w{i}" for i in range(n)]
    texts = [" ".join(first[:k] + [f"{k}x{i}" for i in range(n - k)]) for k in (n, n * 19 // 20, n // 2)]
    column = pa.array(texts)
    size, node, _, sketch = jaccard_join.outlines(column, 5, 80)
    blocks = jaccard_join.block_contents(column, 5, 80)[1].to_pylist()
    nodes = spark.createDataFrame([(int(a), int(b), bytes(c.as_py())) for a, b, c in zip(node, size, sketch)],
                                  "node bigint, n_shingles bigint, sketch binary")
    lists = spark.createDataFrame([(b, int(a)) for a, of in zip(node, blocks) for b in of], "block bigint, node bigint")
    alone = spark.createDataFrame([], "node bigint, component bigint")
    linked = (int(max(node[:2])), int(min(node[:2])))
    met = jaccard_join.met_pairs(lists, alone, nodes, 80).collect()
    assert linked in {(r["b"], r["a"]) for r in met} and len(met) < 10
    proposed = jaccard_join.unsettled(lists, alone, nodes, 80).collect()
    assert linked in {(r["b"], r["a"]) for r in proposed}
    if n == 1500:
        assert len(proposed) == 1


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(1)
    for _ in range(500):
        s = rng.integers(0, rng.integers(1, 5), rng.integers(0, 30)).tolist()
        assert suffixes.suffix_array(np.array(s, np.int64)).tolist() == sorted(range(len(s)), key=lambda i: s[i:])


@pytest.mark.parametrize("crowd", [repeats.COMPARED, 2])
def test_repeats_equal_a_search_of_all_windows(odd_docs, no_docs, prose_of, monkeypatch, crowd):
    compare = repeats.repeated_windows

    def bounded(data, bounds, anchor):
        assert np.unique(anchor, return_counts=True)[1].max() <= crowd, "too many stretches of one anchor in a task"
        return compare(data, bounds, anchor)

    monkeypatch.setattr(repeats, "CROWD", crowd, raising=False)
    monkeypatch.setattr(repeats, "repeated_windows", bounded)
    shared, size = prose_of(2, 60), repeats.LENGTH
    texts = [shared, prose_of(9, 40) + " " + shared[13:230] + prose_of(8, 30), "é" * 150, "ab " * 100,
             prose_of(7, 50) + shared[:199] + "!", prose_of(7, 50), prose_of(6, 30) + shared[100:301]]
    texts += [f"{i} own start {i} " + shared[20:300] + f" {i % 3} own end {i}" for i in range(12)]
    docs = odd_docs(texts)
    rows = [((r["text"] or "").encode(), r["doc_id"]) for r in docs.collect()]
    seen = collections.Counter(t[i:i + size] for t, _ in rows for i in range(len(t) - size + 1))
    want = collections.Counter()
    for text, key in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if seen[text[i:i + size]] > 1:
                gone[i:i + size] = True
        want[key, len(text), np.frombuffer(text, np.uint8)[~gone].tobytes()] += 1
    got = repeats.remove_repeats(docs).select("row.doc_id", "n_bytes", "kept").collect()
    assert collections.Counter((r[0], r[1], bytes(r[2])) for r in got) == want
    assert repeats.remove_repeats(no_docs).count() == 0


def test_tiles_cover_moved_parts():
    item = list(range(40))
    assert sum(n for *_, n in decontaminate.tiles(item, item[20:] + [99] + item[:20])) == 40
    assert decontaminate.tiles(item, [1, 2, 3, 4]) == [] and decontaminate.tiles([7] * 9, [7] * 6) == [(0, 0, 6)]


def test_leaks_in_any_order(spark, odd_docs, no_docs, prose_of, monkeypatch):
    items = [prose_of(11, 30), prose_of(17, 40), "too short", None, ""]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    w = items[1].split()
    docs = odd_docs(["a b c " + items[0].upper() + "!", " ".join(w[20:] + ["moved"] + w[:20]), " ".join(w[:12]), prose_of(1, 90)])
    found = {}
    for block in (decontaminate.BLOCK_CHARS, 100):     # the second cuts the benchmark into several blocks
        monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block)
        rows = decontaminate.leaks(docs, bench, keep=["doc_id"]).collect()
        assert len(rows) == docs.count()
        found[block] = sorted((r["row"]["doc_id"], f["item"]) for r in rows for f in r["found"])
    assert list(found.values()) == [[(0, "0"), (1, "1")]] * 2
    assert decontaminate.leaks(no_docs, bench).count() == 0
    assert all(not r["found"] for r in decontaminate.leaks(docs, bench.limit(0)).collect())


def test_gradients_equal_differences(monkeypatch):
    monkeypatch.setattr(recurrent, "STREAMS", 3)
    rng = np.random.default_rng(1)
    tokens, bounds = rng.integers(0, 67, 200), np.array([0, 30, 30, 90, 200])
    model = recurrent.Model(*(p.astype(np.float64) for p in recurrent.new_model(np.bincount(tokens, minlength=67), 2)))
    steps = next(recurrent.windows(model, tokens, bounds))
    learn, _ = recurrent.gradients(model, steps, tokens)
    for part, gradient in zip(model, learn):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        was, loss = part[at], []
        for change in (1e-4, -1e-4):
            part[at] = was + change
            loss.append(recurrent.gradients(model, next(recurrent.windows(model, tokens, bounds)), tokens)[1])
        part[at] = was
        assert abs((loss[0] - loss[1]) / 2e-4 - gradient[at]) < 1e-5


def test_likelihood(odd_docs, no_docs):
    # Two made-up languages: only a model that remembers the text so far can tell which comes next.
    rng = np.random.default_rng(0)
    texts = [" ".join(f"{'ab'[i % 2]}{k}" for k in rng.integers(0, 40, 60)) for i in range(500)]
    docs = odd_docs(texts)
    training = docs.where("doc_id < 400")
    rows = likelihood.log_likelihood(docs, training).collect()
    assert len(rows) == docs.count()
    counts = collections.Counter(w for r in training.collect() for w in [*lower_words(r["text"]), "\n"])
    total = sum(counts.values())
    for r in rows:
        words = [*lower_words(r["row"]["text"]), "\n"]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert r["base_score"] == pytest.approx(base) and r["train_tokens"] == total
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in counts for w in words))
    held = [r for r in rows if r["row"]["doc_id"] in range(400, 500)]
    assert sum(r["score"] for r in held) > 0.9 * sum(r["base_score"] for r in held)
    assert likelihood.log_likelihood(no_docs, no_docs).count() == 0


def test_all_training_texts_reach_the_network(spark, monkeypatch):
    # A made-up language of two words that take turns; no text is in the first sample.
    docs = columns.stored(spark.createDataFrame([("a b " * 750,)] * 800, "text string").repartition(2), "texts")
    fit, files = likelihood.fit_weights, []
    monkeypatch.setattr(likelihood, "fit_weights", lambda sample, lookup: files.extend(sample.inputFiles()) or fit(sample, lookup))
    rows = likelihood.log_likelihood(docs.limit(20), docs, fit_documents=0).collect()
    assert files, "the fitting task would scan all training texts"
    assert sum(r["score"] for r in rows) > 0.9 * sum(r["base_score"] for r in rows)
    model = recurrent.new_model(np.ones(likelihood.CLOSED * recurrent.GROUP + likelihood.OPEN), likelihood.CLOSED)
    none = likelihood.Lookup(np.zeros(0, np.int64), np.zeros(0, np.int64))
    assert likelihood.learn_all(docs.limit(50), none, model)[1] == 50 * 1501


def test_all_words_of_a_model_sum_to_one():
    model = recurrent.new_model(np.arange(70.0), 2)
    states = np.random.default_rng(0).normal(size=(1, recurrent.WIDTH)).astype(np.float32)
    every = np.arange(70)
    assert np.exp(recurrent.outputs(model, states.repeat(70, 0), every)[0]).sum() == pytest.approx(1, abs=1e-4)


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))


def test_pieces_round_trip(odd_docs, no_docs, vocabulary):
    texts = ["Plain words  here", " \u2581 mark and\u2581mark", "漢字 🙂 é\u0301", "<s> </s> <0x41>", "a\n\n b\r\t", "\0"]
    docs = odd_docs(texts)
    rows = pieces.decode(pieces.encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == docs.count() and all(r["decoded"] == r["row"]["row"]["text"] for r in rows)
    again = pieces.encode(docs.repartition(3), vocabulary).collect()
    key = lambda r: str((r["row"]["doc_id"], r["row"]["text"], r["pieces"]))
    assert sorted(map(key, again)) == sorted(key(r["row"]) for r in rows)
    assert pieces.encode(no_docs, vocabulary).count() == 0


def test_segmentations_have_their_exact_chances(vocabulary):
    word, draws = "lower", 40_000
    ids, bounds = pieces.sample(pa.array([word] * draws), np.arange(draws).astype(np.uint64), vocabulary)
    seen = collections.Counter(tuple(ids[a:b].tolist()) for a, b in zip(bounds, bounds[1:]))
    text, known = b" " + word.encode(), collections.defaultdict(list)
    for i, (a, b) in enumerate(zip(vocabulary.bounds, vocabulary.bounds[1:])):
        if b > a and i not in vocabulary.byte_ids:
            known[vocabulary.data[a:b].tobytes()].append(i)

    def ways(at):
        if at == len(text):
            yield (), 0.0
        for end in range(at + 1, len(text) + 1):
            for i in known.get(text[at:end], ()):
                yield from (((i, *rest), s + vocabulary.score[i]) for rest, s in ways(end))

    weight = {path: math.exp(s) for path, s in ways(0)}
    for path, w in weight.items():
        share = w / sum(weight.values())
        assert abs(seen[path] / draws - share) < 5 * math.sqrt(share / draws) + 1e-4


def test_pipeline_stages(spark, odd_docs, prose_of):
    leak, copy = prose_of(40, 70), prose_of(50, 120)
    texts = [prose_of(i, 100) for i in range(20)] + [copy, copy + " end", leak, prose_of(60, 90) + " token = abcdef123456"]
    docs, folder = odd_docs(texts), corpus_pipeline.cl.ss.run_dir(spark, "tables")
    spark.createDataFrame([(0, leak)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs.columns, corpus_pipeline.cl.stored(stage(spark, docs, folder), "stage")
        assert docs.columns[:len(before)] == before
    text = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert {*range(20), 23} <= {*text} and 22 not in text and len({20, 21} & {*text}) == 1 and 900 not in text
    assert text[23].endswith(" [assign]")


def test_small_corpora_of_long_texts_are_read_whole(spark, monkeypatch):
    # Made-up texts, all of which fit into the first sample.
    docs = spark.createDataFrame([("a b " * 750,)] * 30, "text string")
    learn, seen = likelihood.learn_all, []

    def counted(*args):
        model, n = learn(*args)
        seen.append(n)
        return model, n

    monkeypatch.setattr(likelihood, "learn_all", counted)
    assert likelihood.log_likelihood(docs.limit(3), docs).count() == 3
    assert seen == [30 * 1501]


def test_stages_take_maps_and_a_column_named_pieces(spark):
    rows = [(1, "one two three four five six", {"a": 1}, "x"), (2, "one two three four five six", {"a": 2}, "y"), (3, "else", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tags map<string,int>, pieces string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == 2
    if "TOKENIZER_DIR" in os.environ:
        assert corpus_pipeline.cut_into_pieces(spark, kept, "").columns == docs.columns
