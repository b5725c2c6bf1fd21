"""Texts as SentencePiece ids, and back.

A unigram model picks the pieces with the highest total log-probability.  The library
encodes one text at a time; giant texts are cut into chunks that are encoded side by
side.  A piece may cross the border of two chunks, so each chunk first gives a matrix:
the best score for each number of characters that the piece before takes from it and
that its last piece takes from the next.  Multiplied in the max-plus algebra (in any
grouping, as the product is associative) these tell where the best path crosses each
border.  Then every chunk finds its own pieces between its two crossings.

A BPE model merges pieces by rank instead.  As none of its pieces goes on past the end
of a word, words can be encoded apart: they take the place of single pieces in the
matrices, and the ids are those of the whole text.

Results for odd input: a null or empty text has no ids; characters without a piece become
byte pieces; a text that decodes to something else (it holds the blank mark itself) is
marked as not exact; repeated rows each give a row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

#: Characters above which a text is cut, and characters in a chunk.
GIANT, CHUNK = 50_000, 16_384
BLANK = "▁"
NORMAL, UNIGRAM, BPE, UNKNOWN_PENALTY = 1, 1, 2, 10.0
#: A word with the blanks before it, and the characters from which on no border of chunks cuts it.
WORD, LONG_WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+"), 64


def read_model(path: str) -> bytes:
    """A model file, unchanged."""
    with open(path, "rb") as file:
        model = file.read()
    if ModelProto.FromString(model).trainer_spec.model_type not in (UNIGRAM, BPE):
        raise ValueError(f"{path} is neither a unigram nor a BPE model")
    return model


class Lattice:
    """The pieces that can stand at each place of a text."""

    def __init__(self, model: bytes) -> None:
        proto = ModelProto.FromString(model)
        normal = [(i, p.piece, p.score) for i, p in enumerate(proto.pieces) if p.type == NORMAL]
        self.reach = max(len(p) for _, p, _ in normal)
        self.singles = {p for _, p, _ in normal if len(p) == 1}
        self.unknown = min(s for *_, s in normal) - UNKNOWN_PENALTY
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == 6}
        self.unknown_id = next(i for i, p in enumerate(proto.pieces) if p.type == 2)
        self.prefix = BLANK if proto.normalizer_spec.add_dummy_prefix else ""
        self.found = ahocorasick.Automaton()
        for i, piece, score in normal:
            self.found.add_word(piece, (len(piece), score, i))
        self.found.make_automaton()

    def borders(self, text: str, chunk: int) -> list[int]:
        """Where the chunks of a text start."""
        return [*range(0, len(text), chunk)]

    def edges(self, text: str) -> list[list[tuple[int, float, int]]]:
        """For each end: start, score and id of the pieces that end there."""
        ends: list[list[tuple[int, float, int]]] = [[] for _ in range(len(text) + 1)]
        for end, (length, score, i) in self.found.iter(text):
            ends[end + 1].append((end + 1 - length, score, i))
        for at, c in enumerate(text):
            if c not in self.singles:
                ends[at + 1].append((at, self.unknown, -1))
        return ends

    def scores(self, edges: list, start: int, size: int, like: list[float] | None = None) -> list[float]:
        """Best score at each place for paths from ``start``; pieces start before ``size``.

        Paths from different starts soon meet.  When a whole reach of places differs from
        ``like`` by one constant, so does all that follows.
        """
        low = float("-inf")
        best = [low] * len(edges)
        best[start] = 0.0
        same, gap = 0, 0.0
        for end in range(start + 1, len(edges)):
            top = low
            for begin, score, _ in edges[end]:
                if begin < size and best[begin] + score > top:
                    top = best[begin] + score
            best[end] = top
            if like is not None and top > low and like[end] > low:
                same = same + 1 if abs(top - like[end] - gap) < 1e-9 else 1
                gap = top - like[end] if same == 1 else gap
                if same > self.reach:
                    best[end + 1 :] = [x + gap for x in like[end + 1 :]]
                    break
            else:
                same = 0
        return best

    def matrix(self, text: str, size: int) -> np.ndarray:
        """Best scores from each entry to each exit of a chunk of ``size`` characters and what follows it."""
        edges, first, rows = self.edges(text), None, []
        for entry in range(self.reach):
            if entry > size:
                rows.append([float("-inf")] * self.reach)
                continue
            best = self.scores(edges, entry, size, first)
            first = first or best
            out = best[size : size + self.reach]
            rows.append(out + [float("-inf")] * (self.reach - len(out)))
        return np.array(rows)

    def pieces(self, text: str, size: int, entry: int, leave: int) -> list[int]:
        """Ids of the best path between two crossings."""
        edges = self.edges(text)
        best, at, out = self.scores(edges, entry, size), size + leave, []
        while at > entry:
            begin, _, i = max((e for e in edges[at] if entry <= e[0] < size), key=lambda e: best[e[0]] + e[1])
            if i < 0:
                out += [self.bytes.get(b, self.unknown_id) for b in reversed(text[begin:at].encode())] if self.bytes else [self.unknown_id]
            else:
                out.append(i)
            at = begin
        return out[::-1]


class Words:
    """The words of a text, each as a BPE model encodes it."""

    def __init__(self, model: bytes) -> None:
        proto = ModelProto.FromString(model)
        self.reach = LONG_WORD
        self.prefix = BLANK if proto.normalizer_spec.add_dummy_prefix else ""
        apart = not any(re.search(f"[^{BLANK}]{BLANK}", p.piece) for p in proto.pieces)
        self.word = WORD if apart else re.compile("(?s:.+)")
        proto.normalizer_spec.add_dummy_prefix = False
        self.library = SentencePieceProcessor(model_proto=proto.SerializeToString())

    def borders(self, text: str, chunk: int) -> list[int]:
        """Where the chunks of a text start: a border inside a long word moves to its end."""
        ends = np.array([0, *(m.end() for m in self.word.finditer(text))])
        at, out = 0, []
        while at < len(text):
            out.append(at)
            at += max(chunk, self.reach)
            if at < len(text):
                after = np.searchsorted(ends, at, "right")
                if ends[after - 1] < at and ends[after] - ends[after - 1] >= self.reach:
                    at = int(ends[after])
        return out

    def matrix(self, text: str, size: int) -> np.ndarray:
        """Zero for each entry at the start of a word and the exit that its path leads to."""
        ends = [0, *(m.end() for m in self.word.finditer(text))]
        cells = np.full((self.reach, self.reach), -np.inf)
        cells[[e for e in ends if e < min(size, self.reach)], next(e for e in ends if e >= size) - size] = 0.0
        if size < self.reach:
            cells[size, 0] = 0.0
        return cells

    def pieces(self, text: str, size: int, entry: int, leave: int) -> list[int]:
        """Ids of the words between two crossings."""
        return self.library.encode(text[entry : size + leave])


def lattice_of(model: bytes) -> Lattice | Words:
    return (Words if ModelProto.FromString(model).trainer_spec.model_type == BPE else Lattice)(model)


def crossings(matrices: list[np.ndarray]) -> list[int]:
    """Where the best path enters each chunk, and 0 for the end of the last."""
    score = np.full(len(matrices[0]), -np.inf)
    score[0] = 0.0
    came = []
    for matrix in matrices:
        through = score[:, None] + matrix
        came.append(through.argmax(0))
        score = through.max(0)
    out = [0]
    for back in reversed(came):
        out.append(int(back[out[-1]]))
    return out[::-1]


def _giant_ids(rows: DataFrame, model: bytes, chunk: int) -> DataFrame:
    """``_row, ids`` of giant texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattice_of(model)
        for row, text in (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            text = lattice.prefix + text.replace(" ", BLANK)
            starts = lattice.borders(text, chunk)
            ends = [*starts[1:], len(text)]
            parts = [text[at : end + lattice.reach - 1] for at, end in zip(starts, ends, strict=True)]
            sizes = [end - at for at, end in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_pydict({"_row": [row] * len(parts), "chunk": [*range(len(parts))], "size": sizes, "part": parts})

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattice_of(model)
        for batch in batches:
            _, _, sizes, parts = (c.to_pylist() for c in batch.columns)
            cells = [lattice.matrix(part, size).tobytes() for part, size in zip(parts, sizes, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(cells, pa.binary())], ["_row", "chunk", "cells"])

    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, found in (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            cells = [np.frombuffer(f["cells"]) for f in sorted(found, key=lambda f: f["chunk"])]
            places = crossings([c.reshape(round(len(c) ** 0.5), -1) for c in cells])
            columns = {"_row": [row] * len(cells), "chunk": [*range(len(cells))], "entry": places[:-1], "leave": places[1:]}
            yield pa.RecordBatch.from_pydict(columns)

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattice_of(model)
        for batch in batches:
            row, number, size, part, entry, leave = batch.columns
            ids = [lattice.pieces(*x) for x in zip(*(c.to_pylist() for c in (part, size, entry, leave)), strict=True)]
            yield pa.RecordBatch.from_arrays([row, number, pa.array(ids, pa.list_(pa.int32()))], ["_row", "chunk", "ids"])

    chunks = rows.mapInArrow(cut, "_row binary, chunk long, size long, part string").repartition("_row", "chunk")
    matrices = chunks.mapInArrow(weigh, "_row binary, chunk long, cells binary")
    # a text has a small matrix for every chunk: the list is far shorter than the text
    listed = matrices.groupBy("_row").agg(F.collect_list(F.struct("chunk", "cells")).alias("found"))
    places = listed.mapInArrow(cross, "_row binary, chunk long, entry long, leave long")
    traced = chunks.join(places, ["_row", "chunk"]).select("_row", "chunk", "size", "part", "entry", "leave")
    traced = traced.mapInArrow(trace, "_row binary, chunk long, ids array<int>")
    ordered = F.array_sort(F.collect_list(F.struct("chunk", "ids")))
    return traced.groupBy("_row").agg(F.flatten(F.transform(ordered, lambda x: x["ids"])).alias("ids"))


def with_pieces(documents: DataFrame, model: str, text: str = "text", giant: int = GIANT, chunk: int = CHUNK) -> DataFrame:
    """The documents, all columns but the text, with ``ids`` and whether they decode to the text (``exact``)."""
    proto = read_model(model)
    kept = [c for c in documents.columns if c not in (text, "ids", "exact")]
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = documents.select(*(F.col(f"`{c}`") for c in kept), whole.alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = SentencePieceProcessor(model_proto=proto)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column(len(kept)).to_pylist()
                ids = part.column(len(kept) + 1).to_pylist() if part.num_columns > len(kept) + 1 else library.encode(texts, num_threads=1)
                exact = [a == b for a, b in zip(library.decode(ids, num_threads=1), texts, strict=True)] if texts else []
                columns = [*part.columns[: len(kept)], pa.array(ids, pa.list_(pa.int32())), pa.array(exact, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "ids", "exact"])

    schema = f"{fields}{', ' if fields else ''}ids array<int>, exact boolean"
    long = rows.where(F.length("_text") > giant).withColumn("_row", F.unhex(F.sha2("_text", 256)))
    ids = _giant_ids(long.select("_row", "_text").dropDuplicates(["_row"]), proto, chunk)
    joined = long.join(ids, "_row").select(*(F.col(f"`{c}`") for c in kept), "_text", "ids")
    return rows.where(F.length("_text") <= giant).mapInArrow(encode, schema).unionByName(joined.mapInArrow(encode, schema))
