"""Token ids of a corpus as flat binary files.

Documents are ordered by key and cut into shards.  A shard has one file of unsigned
integers (two bytes each if the vocabulary allows, else four), one file with the
64-bit end of each document, and one with the 64-bit keys.  The number of ids before
a shard is a prefix sum over the manifest.  Readers memory-map the files.

White space separates words for the tokenizers this is made for, so each distinct
word of a task is encoded once and its ids are copied from then on.

Results for odd input: a null or empty text has only the end id; a null key counts as
the smallest; repeated keys are ordered by text, and repeated rows each get a place;
an empty table writes no ids.
"""

from __future__ import annotations

import os
import posixpath
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylens.llm.shards import commit, filesystem, in_shards, one_task_each, temporary_name

SHARD_BYTES = 64 << 20
#: Words, and words without the signs after them, that a task remembers before it starts anew.
MAX_WORDS, MAX_STEMS = 700_000, 1_500_000
#: Bytes encoded at once.
MAX_BYTES = 2 << 20
NULL_KEY = -(2**63)


class _Memory(dict):
    """Numbers strings in the order in which they are first seen, and holds the ids of each."""

    def __init__(self, ids: list[int]) -> None:
        super().__init__({b"\n": 0})  # no word has a line break
        self.ids, self.starts = np.array(ids, np.uint32), np.array([0, len(ids)])

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def numbered(self, words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
        """The number of each word, and the words that are new."""
        known = len(self)
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return at, [*islice(self, known, None)] if len(self) > known else []

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def taken(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered words one after the other, and how many each has."""
        lengths = self.starts[at + 1] - self.starts[at]
        before = np.cumsum(lengths) - lengths
        return self.ids[np.repeat(self.starts[at] - before, lengths) + np.arange(lengths.sum())], lengths


#: A word that ends in ASCII signs: the tokenizer never joins them to the letter or digit before.
_SIGNS_AFTER = re.compile(rb"(.*[a-z0-9])([^a-z0-9\x80-\xff]+)", re.S)


class WordEncoder:
    """Encodes texts word by word with a memory of words, and of words without the signs after them."""

    def __init__(self, tokenizer: Tokenizer, end: int) -> None:
        self.tokenizer, self.end = tokenizer, end
        lower = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"
        self.plain = bytes.lower if lower else bytes
        self.words, self.stems = _Memory([end]), _Memory([])

    def parts(self, word: bytes) -> tuple[bytes, bytes]:
        if b"<" in word:  # may be a special token, which counts as it is written
            return word, b"\n"
        word = self.plain(word)
        match = _SIGNS_AFTER.fullmatch(word)
        return match.groups() if match else (word, b"\n")

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a few texts or parts of texts, and each word's number and count of ids.

        The text ``b"\\n"`` stands for the end id, number 0.
        """
        if len(self.words) > MAX_WORDS:  # cheap to build again from the stems
            self.words = _Memory([self.end])
        if len(self.stems) > MAX_STEMS:
            self.stems = _Memory([])
        at, new = self.words.numbered([w for text in texts for w in ([text] if text == b"\n" else text.split())])
        if new:
            pairs, unseen = self.stems.numbered([part for word in new for part in self.parts(word)])
            if unseen:
                found = [x.ids for x in self.tokenizer.encode_batch_fast([w.decode() for w in unseen], add_special_tokens=False)]
                self.stems.add(np.array([i for x in found for i in x], np.uint32), np.array([len(x) for x in found]))
            ids, lengths = self.stems.taken(pairs)
            self.words.add(ids, lengths.reshape(-1, 2).sum(1))
        ids, lengths = self.words.taken(at)
        return ids, at, lengths


def _parts(text: bytes) -> Iterator[bytes]:
    """A text in parts of about ``MAX_BYTES``, cut at white space."""
    at = 0
    while len(text) - at > MAX_BYTES:
        cut = max(text.rfind(b, at, at + MAX_BYTES) for b in (b" ", b"\n", b"\t"))
        cut = cut if cut > at else min((x for b in (b" ", b"\n", b"\t") if (x := text.find(b, at + MAX_BYTES)) > 0), default=len(text))
        yield text[at:cut]
        at = cut
    yield text[at:]


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    end: int,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> list[dict]:
    """Write the ids of all documents to ``folder`` and return the manifest's entries.

    ``tokenizer`` is a file of the tokenizers library; ``end`` follows each document.
    """
    with open(tokenizer) as file:
        model = file.read()
    wide = max(end + 1, Tokenizer.from_str(model).get_vocab_size()) > 1 << 16
    kind = "<u4" if wide else "<u2"
    rows = documents.select(
        F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(NULL_KEY)).alias("key"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    ordered, _ = in_shards(rows, "key", F.octet_length("text"), shard_bytes, "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = WordEncoder(Tokenizer.from_str(model), end)
        shard, ends, keys, total = None, [], [], 0
        out = fs = None
        paths: dict[str, str] = {}

        def flush(texts: list[bytes]) -> None:
            nonlocal total
            ids, at, lengths = encoder.encode(texts)
            out.write(ids.astype(kind).tobytes())
            ends.append(total + np.cumsum(lengths)[at == 0])
            total += len(ids)

        for batch in batches:
            if out is None and batch.num_rows:
                shard = batch.column(2)[0].as_py()
                fs, _ = filesystem(folder)
                paths = {n: temporary_name(folder, f"{shard:05d}.{n}") for n in ("ids", "ends", "keys")}
                out = fs.open_output_stream(paths["ids"])
            keys.append(batch.column(0).to_numpy())
            waiting, size = [], 0
            for value in batch.column(1):
                for part in _parts(value.as_py()):
                    if size + len(part) > MAX_BYTES and waiting:
                        flush(waiting)
                        waiting, size = [], 0
                    waiting.append(part if part != b"\n" else b"")
                    size += len(part)
                waiting.append(b"\n")
            flush(waiting)
        if out is not None:
            out.close()
            for name, parts in (("ends", ends), ("keys", keys)):
                with fs.open_output_stream(paths[name]) as file:
                    file.write(np.concatenate(parts).astype("<i8").tobytes())
            row = {"shard": shard, "documents": sum(map(len, keys)), "tokens": total, **paths}
            yield pa.RecordBatch.from_pylist([row])

    written = ordered.select("key", "text", "shard").mapInArrow(
        write, "shard long, documents long, tokens long, ids string, ends string, keys string"
    )
    files, start = [], 0
    for row in sorted(written.collect(), key=lambda r: r.shard):
        names = {n: f"{row.shard:05d}.{n}" for n in ("ids", "ends", "keys")}
        made = {f"temporary_{n}": row[n] for n in names}
        files.append({**names, **made, "kind": kind, "start": start, "documents": row.documents, "tokens": row.tokens})
        start += row.tokens
    return commit(folder, files, ("ids", "ends", "keys"))


def mapped(folder: str, name: str, kind: str) -> np.ndarray:
    """A file's numbers: memory-mapped where the folder is mounted, else read from its store."""
    fs, path = filesystem(folder)
    path = posixpath.join(path, name)
    if not fs.get_file_info(path).size:
        return np.empty(0, kind)
    if fs.type_name == "local":
        return np.memmap(path, kind, "r")
    with fs.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), kind)


def read_tokens(spark: SparkSession, folder: str, files: list[dict], key: str = "doc_id") -> DataFrame:
    """Per document, from the files: ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                ids = mapped(folder, file["ids"], file["kind"])
                ends, keys = mapped(folder, file["ends"], "<i8"), mapped(folder, file["keys"], "<i8")
                starts = np.concatenate([[0], ends[:-1]])
                crcs = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys, pa.int64(), mask=np.asarray(keys == NULL_KEY)),
                        pa.array(starts + file["start"]),
                        pa.array(ends - starts),
                        pa.array(crcs, pa.int64()),
                    ],
                    [key, "start", "n_tokens", "ids_crc32"],
                )

    schema = "ids string, ends string, keys string, kind string, start long, documents long, tokens long"
    return one_task_each(spark, files, schema).mapInArrow(read, f"`{key}` long, start long, n_tokens long, ids_crc32 long")
