"""Spelling variants, shared conversation beginnings and nearest neighbours, against plain versions."""

import collections
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fanpulse.llm import neighbours, prefixes, spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced code point parts two words."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def test_spelling_forms_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    words = {"": 5, "ab": 3, "a": 40, "é": 2, "x" * 3000: 20, "x" * 2999 + "y": 2}
    for base in ("colour", "éclair", "banana", "aaaaaa", "listen", "silent"):
        for _ in range(40):
            w = list(base)
            for _ in range(int(rng.integers(0, 3))):
                i = int(rng.integers(0, len(w)))
                w[i:i + int(rng.integers(0, 2))] = list(rng.choice(list("abné"), int(rng.integers(0, 2))))
            words["".join(w)] = int(10 ** rng.integers(0, 4))
    rows = [(w, n - 1) for w, n in words.items()] + [(w, 1) for w in words] + [(None, 7)]
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_forms(spark.createDataFrame(rows, "word string, n long")).collect()}
    words.pop("")
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        if best and words[best] >= 10 * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    assert got == {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert spelling.spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0


def test_letter_runs(spark):
    # Made-up text; only A to Z are lower-cased.
    rows = [("ÀBCDEFG short abcdefgh1hijklmnop",), (None,), ("",)]
    got = spark.createDataFrame(rows, "text string").select(spelling.letter_runs(F.col("text")).alias("r")).collect()
    assert [r["r"] for r in got] == [["Àbcdefg", "abcdefgh", "hijklmnop"], [], []]


def test_prefix_tree_equals_a_plain_one(spark):
    # Made-up turns: shared beginnings, whole copies, one conversation that begins another, nulls and repeated rows.
    talks = {1: "abc", 2: "abc", 3: "ab", 4: "abd", 5: "x", 6: "", 7: "abcd" * 30, 70_000: "abc", 12: "ab", -3: "x"}
    rows = [(c, i, "user" if i % 2 else None, None if t == "d" else t * 3, "extra") for c, text in talks.items() for i, t in enumerate(text)]
    rows += [(None, 0, "user", "lost", "extra"), (8, None, "user", "n", ""), (8, 0, "user", "m", ""), (8, 0, "user", "m", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    seqs = {c: tuple(("user" if i % 2 else "", "" if t == "d" else t * 3) for i, t in enumerate(text)) for c, text in talks.items()}
    seqs[8] = (("user", "n"), ("user", "m"), ("user", "m"))
    members = collections.defaultdict(list)
    for c, s in seqs.items():
        for d in range(len(s) + 1):
            members[s[:d]].append(c)
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    kids = collections.Counter(q[:-1] for q in members if q)
    want = collections.Counter((
        min(m), len(p), min(members[p[:-1]]) if p else None, len(m), kids[p], sum(not kids[q] for q in below[p]),
        sum((len(members[q]) - 1) * len(q[-1][1]) for q in below[p] if q),
        hashlib.sha256(",".join(str(c) for c in sorted(m) if len(seqs[c]) == len(p)).encode()).hexdigest()) for p, m in members.items())
    ids = spark.createDataFrame([(c,) for c in [*talks, None]], "id long")
    assert collections.Counter(map(tuple, prefixes.prefix_tree(turns, ids).collect())) == want
    assert prefixes.prefix_tree(turns.limit(0)).count() == 0


def plain_neighbours(rows, queries, k):
    vectors = np.array([v for _, v in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    keys = np.array([i for i, _ in rows])
    out = {}
    for q in queries:
        score = vectors @ vectors[list(keys).index(q)]
        order = [i for i in np.lexsort((keys, -score.round(12))) if keys[i] != q]
        out[q] = [int(keys[i]) for i in order[:k]]
    return out


def test_neighbours_reach_the_wanted_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 20)
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 1 << 10)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * 0.5).tolist()) for i in range(1500)]
    odd = [(None, [1.0] * 8), (9001, None), (9002, []), (9003, [0.0] * 8), (9004, [1.0] * 7 + [None]), (9005, [float("nan")] * 8),
           (9006, [float("inf")] * 8), (9007, [1.0] * 3)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    want = plain_neighbours(rows, range(0, 1500, 10), 5)
    assert set(got) == set(want) and all(len(v) == 5 for v in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 5 for q in want]) >= 0.9


@pytest.mark.parametrize("copies", [3, 40])
def test_copies_and_small_tables_are_exact(spark, copies):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(copies)] + [(100, [3.0, 1.0, 0.0]), (101, [2.0, 4.0, 6.5]), (102, [0.0, 0.0, 1.0])]
    table = spark.createDataFrame(rows + rows[:2], "vec_id long, embedding array<float>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest_neighbours(table, table).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    assert got == plain_neighbours(rows, [i for i, _ in rows], 5)
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0
