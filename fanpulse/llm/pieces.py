"""Sampled SentencePiece segmentations, and lossless decoding.

A vocabulary's pieces span a lattice over each word.  Filtering forward sums
up the probability of all ways to reach each position; sampling backward then
draws one segmentation from exactly that distribution.  Each draw depends only
on the row's key, the seed and the place in the text, so it is the same on
every run and cluster.  Words are worked out once per slice of texts and
sampled wherever they stand.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fanpulse.llm import columns as cl
from fanpulse.sources import tables as tb

MODEL = "piece_bpe_32k.model"
SPACE, MARK = b" ", "▁".encode()
STEP = np.uint64(0x100000001B3)
BYTE_SCORE = -25.0      # log probability of a single byte, used where no piece fits
TABLE_BITS = 20
SLICE = 2 << 20         # bytes of text at once; a lattice takes many times its text


class Pieces(NamedTuple):
    """A vocabulary: the bytes of all pieces, their bounds, log probabilities and lookup by hash."""

    data: np.ndarray
    bounds: np.ndarray
    score: np.ndarray
    byte_ids: np.ndarray                # byte -> piece
    known: list[tuple[int, np.ndarray, np.ndarray]]     # length, sorted hashes, pieces
    maybe: np.ndarray                   # bit table of all hashes


def hash_bytes(values: np.ndarray) -> int:
    out = np.zeros(1, np.uint64)
    for v in values:
        out = (out + np.uint64(v) + np.uint64(1)) * STEP
    return int(out[0])


def load_pieces(path: str, sharpness: float = 1.0) -> Pieces:
    """Read a SentencePiece model.

    Merge-based models rank their pieces and give no probabilities; a piece's
    is then taken to fall with its rank.  Greater `sharpness` favours likely
    segmentations more.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    texts, scores, byte_ids = [], np.zeros(size), np.zeros(256, np.int32)
    by_length: dict[int, dict[int, int]] = {}
    for i in range(size):
        piece, scores[i] = model.id_to_piece(i), model.get_score(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(piece.encode().replace(MARK, SPACE))
            by_length.setdefault(len(texts[-1]), {})[hash_bytes(np.frombuffer(texts[-1], np.uint8))] = i
    if (scores == np.round(scores)).all():
        scores = -np.log(2.0 - scores)
    scores *= sharpness
    scores[byte_ids] = BYTE_SCORE
    maybe = np.zeros(1 << TABLE_BITS, bool)
    known = []
    for length, found in sorted(by_length.items()):
        hashes = np.array(sorted(found), np.uint64)
        maybe[(cl.mix(hashes) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] = True
        known.append((length, hashes, np.array([found[int(h)] for h in hashes], np.int32)))
    data = np.frombuffer(b"".join(texts), np.uint8)
    return Pieces(data, np.concatenate([[0], np.cumsum([len(t) for t in texts])]), scores, byte_ids, known, maybe)


def lattice(data: np.ndarray, bounds: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pieces that fit inside the words: start, length and piece of each."""
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    at, hashed = np.arange(len(data)), np.zeros(len(data), np.uint64)
    found, length = [], 0
    # A byte stands alone where it is part of a longer character or has no piece of its own.
    alone = np.ones(256, bool)
    for size, hashes, ids in pieces.known:
        while length < size:
            inside = left[at] > length
            at, hashed = at[inside], hashed[inside]
            hashed = (hashed + data[at + length] + np.uint64(1)) * STEP
            length += 1
        rows = np.flatnonzero(pieces.maybe[(cl.mix(hashed) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)])
        place = np.minimum(np.searchsorted(hashes, hashed[rows]), len(hashes) - 1)
        hit = hashes[place] == hashed[rows]
        found.append((at[rows[hit]], np.full(hit.sum(), size), ids[place[hit]]))
        if size == 1:
            alone[pieces.data[pieces.bounds[ids]]] = False
    single = np.flatnonzero(alone[data])
    found.append((single, np.ones(len(single), np.int64), pieces.byte_ids[data[single]]))
    return tuple(np.concatenate(x) for x in zip(*found))


class Paths(NamedTuple):
    """For each end position: the range of its pieces, and each piece's start and share, summed up."""

    first: np.ndarray
    start: np.ndarray
    piece: np.ndarray
    upto: np.ndarray


def filter_forward(data: np.ndarray, bounds: np.ndarray, pieces: Pieces) -> Paths:
    """How likely a segmentation that reaches a position gets there by each of the pieces ending at it."""
    start, size, piece = lattice(data, bounds, pieces)
    origin = np.repeat(bounds[:-1], np.diff(bounds))
    depth = start + size - origin[start]
    # By distance from the word's start, so that what comes before is known; long pieces first.
    order = np.lexsort((-size, start + size, depth))
    start, size, piece, depth = start[order], size[order], piece[order], depth[order]
    end = start + size - 1                      # the last byte stands for the position after it
    reach = np.zeros(len(data) + 1)             # log probability of reaching it from the word's start
    share = np.empty(len(start))
    score = pieces.score[piece]
    levels = np.flatnonzero(np.diff(depth, prepend=-1))
    for a, b in zip(levels, [*levels[1:], len(start)]):
        s, e = start[a:b], end[a:b]
        value = score[a:b] + np.where(s == origin[s], 0.0, reach[s - 1])
        group = np.flatnonzero(np.diff(e, prepend=-1))
        count = np.diff(np.append(group, len(e)))
        top = np.repeat(np.maximum.reduceat(value, group), count)
        weight = np.exp(value - top)
        total = np.add.reduceat(weight, group)
        reach[e[group]] = top[group] + np.log(total)
        share[a:b] = weight / np.repeat(total, count)
    order = np.argsort(end, kind="stable")
    start, piece, share, end = start[order], piece[order], share[order], end[order]
    first = np.searchsorted(end, np.arange(len(data) + 1))
    total = np.cumsum(share)
    before = np.concatenate([[0.0], total])[first[end]]
    upto = total - before
    upto[first[1:][np.diff(first) > 0] - 1] = 2.0   # the last piece takes whatever rounding leaves
    return Paths(first, start, piece, upto)


def sample(texts: pa.Array, seeds: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """One segmentation per text: all pieces, and the texts' bounds among them."""
    data, bounds = cl.text_bytes(pc.binary_join_element_wise(pa.scalar(" "), pc.fill_null(texts, ""), pa.scalar("")))
    # No piece holds a line break, or a space after anything but spaces: words end there.
    blank, line = data == 32, data == 10
    begins = np.zeros(len(data), bool)
    begins[1:] = blank[1:] & ~blank[:-1] | line[1:] | line[:-1]
    begins[bounds[:-1]] = True
    cuts = np.append(np.flatnonzero(begins), len(data))
    words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    coded = words.dictionary_encode()
    code = coded.indices.to_numpy(zero_copy_only=False)
    offsets, raw = coded.dictionary.buffers()[1:]
    ends = np.frombuffer(offsets, np.int64)[:len(coded.dictionary) + 1]
    paths = filter_forward(np.frombuffer(raw, np.uint8)[:ends[-1]], ends, pieces)

    text_of = np.searchsorted(bounds, cuts[:-1], side="right") - 1
    place = (cuts[1:] - bounds[text_of]).astype(np.uint64)
    base = cl.mix(seeds.astype(np.uint64))[text_of]
    word, origin, at = np.arange(len(code)), ends[:-1][code], ends[1:][code]
    drawn = []
    while len(word):
        draw = (cl.mix(base + place) >> np.uint64(11)).astype(np.float64) / (1 << 53)
        edge = paths.first[at - 1]
        open_ = np.flatnonzero(paths.upto[edge] <= draw)
        while len(open_):
            edge[open_] += 1
            open_ = open_[paths.upto[edge[open_]] <= draw[open_]]
        drawn.append((word, paths.piece[edge]))
        start = paths.start[edge]
        more = start > origin
        place = (place - (at - start).astype(np.uint64))[more]
        word, origin, at, base = word[more], origin[more], start[more], base[more]
    count = np.zeros(len(code), np.int64)
    for word, _ in drawn:
        count[word] += 1
    last = np.cumsum(count)
    out = np.empty(last[-1] if len(last) else 0, np.int32)
    for step, (word, piece) in enumerate(drawn):
        out[last[word] - 1 - step] = piece
    first_word = np.searchsorted(cuts[:-1], bounds)
    return out, np.concatenate([[0], last])[first_word]


def join_pieces(ids: np.ndarray, bounds: np.ndarray, pieces: Pieces) -> pa.Array:
    """The texts that the pieces spell, without the space put before each."""
    size = np.diff(pieces.bounds)[ids]
    ends = np.concatenate([[0], np.cumsum(size)])
    data = pieces.data[np.arange(ends[-1]) + np.repeat(pieces.bounds[ids] - ends[:-1], size)]
    cuts = ends[bounds]
    full = np.diff(cuts) > 0
    data = np.delete(data, cuts[:-1][full])
    cuts = cuts - np.concatenate([[0], np.cumsum(full)])
    return pa.Array.from_buffers(pa.large_string(), len(cuts) - 1,
                                 [None, pa.py_buffer(cuts), pa.py_buffer(data)]).cast(pa.string())


def encode(docs: DataFrame, pieces: Pieces, text: str = "text", key: str = "doc_id", keep: list[str] | None = None,
           seed: int = 0) -> DataFrame:
    """`row` (the kept columns) and `pieces`, a sampled segmentation of each text.

    Rows with equal key and text get equal pieces; a null key is a key like any
    other.  An empty text is the piece for the space that starts every text; a
    null one has null pieces.
    """

    def make(texts: pa.Array, seeds: pa.Array) -> list:
        ids, bounds = sample(texts, seeds.to_numpy().view(np.uint64), pieces)
        return [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids), mask=pc.is_null(texts))]

    names = keep or docs.columns
    seeded = docs.select(F.struct(*[cl.column(c) for c in names]).alias("row"), cl.column(text).alias("text"),
                         F.xxhash64(cl.column(key), F.lit(seed)).alias("seed"))
    return cl.map_texts(seeded, "text", ["row"], "pieces array<int>", make, also=["seed"],
                        slice_bytes=SLICE).select("row.row", "pieces")


def decode(encoded: DataFrame, pieces: Pieces, column: str = "pieces") -> DataFrame:
    """`row` (all columns) and `decoded`, the text that each array of pieces spells; null stays null."""
    source = encoded.select(F.struct(*[cl.column(c) for c in encoded.columns]).alias("row"))

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                lists = pc.struct_field(part.column("row"), column)
                counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                texts = join_pieces(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(counts)]), pieces)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pc.if_else(pc.is_null(lists), None, texts)], names=["row", "decoded"])

    return source.mapInArrow(run, T.StructType([source.schema["row"], T.StructField("decoded", T.StringType())]))


def document_pieces(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding gives its text back."""
    pieces = load_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    docs = tb.read_table(spark, base, "documents").select("doc_id", "text", F.xxhash64("text").alias("digest"))
    back = decode(encode(docs, pieces, keep=["doc_id", "digest"]), pieces)
    return back.select("row.row.doc_id", F.size("row.pieces").cast("long").alias("n_pieces"), "row.pieces",
                       (F.xxhash64("decoded") == F.col("row.row.digest")).alias("lossless"))
