"""Document operators on small made-up texts, against plain computations."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from staylens.llm import leaks, license_scan, pieces, quality, repeats, similar, token_files

SCHEMA = "doc_id long, text string, source string"
WORDS = [f"{a}{b}" for a in ("ta", "re", "mi", "so", "lu") for b in ("n", "ster", "k", "", "ing", "és")]


def prose(seed: int, n: int) -> str:
    """Invented text with line breaks."""
    r = random.Random(seed)
    return "".join(r.choice(WORDS) + str(r.randrange(40)) + r.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(n))


def rows() -> list[tuple]:
    """Copies, near copies, shared passages, and null, empty, blank, repeated and long texts."""
    base = [prose(i, 120) for i in range(12)]
    out = [(i, t, "a") for i, t in enumerate(base)]
    out += [(20 + i, base[0].replace(" ", f" x{i} ", 1), None) for i in range(5)]
    out += [(30, base[1], "b"), (31, prose(99, 30) + base[2][100:600] + prose(98, 30), "b")]
    out += [(40, None, "a"), (41, "", None), (42, " \n\t", "a"), (43, "ab " * 900, "a"), (44, "z" * 700, "a")]
    return [*out, (50, prose(50, 6000), "a"), (51, "All rights reserved. CC BY cc by!", "a")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_equal_brute_force(docs, none):
    seen, expected = set(), {}
    for key, text, _ in sorted(rows(), key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[key] = (key, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    found = {r.doc_id: tuple(r) for r in repeats.repeat_report(docs, bucket_bytes=10_000).collect()}
    assert found == expected
    assert repeats.repeat_report(none).count() == 0
    cut = repeats.remove_repeats(docs)
    assert cut.columns == docs.columns
    assert cut.count() == docs.count()


def test_near_duplicates_equal_brute_force(docs, none):
    sets = {}
    for key, text, _ in rows():
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    like = {a: {b for b in sets if b != a and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    found = {r.doc_id: r for r in similar.similar_documents(docs).collect()}
    assert {k: r.n_links for k, r in found.items()} == {k: len(v) for k, v in like.items()}
    assert {k: r.class_id for k, r in found.items()} == {k: min({k, *v}) for k, v in like.items()}
    assert similar.similar_documents(none).count() == 0


def test_large_group_stays_connected():
    tokens = np.arange(200, dtype=np.uint32)
    texts = [(i, np.append(tokens, np.uint32(1000 + i))) for i in range(300)] + [(900, np.arange(5000, 5200, dtype=np.uint32))]
    links = similar.Bucket(0.8).links(texts)
    assert len(links) == 299
    assert 900 not in {x for link in links for x in link}


def test_large_groups_are_linked_and_counted_in_full(spark, monkeypatch):
    base = prose(70, 300).split()
    texts = [(i, " ".join([*base, f"end{i}"]), "a") for i in range(90)] + [(200 + i, prose(200 + i, 60), "a") for i in range(5)]
    monkeypatch.setattr(similar, "LARGE", 20)
    monkeypatch.setattr(similar, "BLOCK", 25)
    found = {tuple(r) for r in similar.similar_documents(spark.createDataFrame(texts, SCHEMA)).collect()}
    assert found == {(i, 0, 89) for i in range(90)} | {(200 + i, 200 + i, 0) for i in range(5)}


def test_one_row_of_each_group_is_kept(spark):
    a, b, c, d = (prose(i, 80) for i in range(80, 84))
    texts = [(None, a, "x"), (1, a, "x"), (2, a + " more", "x"), (3, b, "x"), (3, b, "x"), (4, c, "x"), (5, c, "x"), (5, d, "x"), (6, None, "x")]
    kept = similar.one_of_each(spark.createDataFrame(texts, SCHEMA)).collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame([texts[i] for i in (0, 3, 5, 7, 8)], SCHEMA).collect()))


def test_leaked_items_are_found(spark, docs, none):
    items = [(1, prose(3, 120)[200:420]), (2, prose(777, 40)), (3, None), (4, "so"), (5, prose(50, 6000)[30_000:30_300])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaks.benchmark_leaks(docs, benchmark, max_items=2).collect()}
    assert found == {(3, 1), (50, 5)}
    assert leaks.without_leaks(docs, benchmark).count() == docs.count() - 2
    assert leaks.benchmark_leaks(none, benchmark.limit(0)).count() == 0


def test_common_short_items_drop_no_documents(spark):
    texts = [(i, prose(i, 60) + " the end", "a") for i in range(30)] + [(40, prose(40, 60) + " rare zebra", "a"), (None, "x", None)]
    benchmark = spark.createDataFrame([(1, "the"), (2, "Rare zebra?"), (3, "the end")], "item_id long, text string")
    frame = spark.createDataFrame(texts, SCHEMA)
    assert leaks.benchmark_leaks(frame, benchmark).count() == 61
    assert {r.doc_id for r in leaks.without_leaks(frame, benchmark).collect()} == {*range(30), None}


def test_item_is_found_before_a_passage_of_its_scattered_words():
    item = "which of the two is it that we see at the end of it all"
    filler = " ".join(f"x{i}" for i in range(400))
    scattered = " y ".join(sorted(item.split()))
    index = leaks.Index([(1, item), (2, "some other words that make up an item")])
    assert [x[0] for x in index.leaks(f"{item} {filler} {scattered} {filler}")] == [1]
    assert not [*index.leaks(f"{filler} {scattered} {filler}")]


def test_short_items_and_scripts_without_spaces_are_found():
    items = [(1, "Blue whale?"), (2, "世界で一番高い山は何ですか。エベレスト山です。"), (3, "长江"), (4, "blue sky"), (5, "?!"), (6, "Blue whale")]
    index = leaks.Index(items)
    found = lambda text: sorted(x[0] for x in index.leaks(text))
    assert found("It is the “blue whale”, not a fish.") == [1, 6]
    assert found("問題：世界で一番高い山は何ですか。エベレスト山です。次の問題") == [2]
    assert found("中国最长的河是长江。") == [3]
    assert found("a blue and a whale; 江长") == []


def test_licenses(docs, none):
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert tuple(found[51])[1:6] == (7, 3, 0, 5, "cc-by,reserved")
    assert tuple(found[40])[1:] == (0, 0, None, None, "", "", 0.0)
    assert license_scan.scan_licenses(none).count() == 0


@pytest.mark.parametrize(
    ("expression", "labels", "value"),
    [
        ("MIT OR GPL-2.0-only AND BSD-3-Clause", {"mit", "gpl", "bsd"}, 0.1),
        ("(MIT OR GPL-2.0-only) AND MPL-2.0 */", {"mit", "gpl", "mpl"}, 0.4),
        ("GPL-2.0-only WITH Classpath-exception-2.0", {"gpl"}, 0.35),
        (") MIT", set(), None),
    ],
)
def test_license_expressions(expression, labels, value):
    assert license_scan.evaluate(expression) == (labels, value)


def test_quality(spark, docs, none):
    found = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert len(found) == docs.count()
    assert found[0].kept
    assert not any(found[k].kept for k in (40, 41, 42, 43, 44))
    assert found[43].n_repeat_words == 900
    assert quality.judge_documents(none).count() == 0
    line = "the same made-up line " * 30  # in texts of many lengths, and nearly all there is in one of them
    texts = [(i, f"{line}\n" + prose(i, 60 + 9 * i), "a") for i in range(60)] + [(99, f"{line}\nso", "a")]
    texts = [(k, t.replace(line, " ".join(f"word{j}" for j in range(80))), s) for k, t, s in texts]
    frame = spark.createDataFrame(texts, SCHEMA)
    assert {r.doc_id for r in quality.judge_documents(frame).where("not kept").collect()} == {99}
    cleaned = quality.clean_documents(frame)
    assert cleaned.count() == 60
    assert cleaned.where("text like '%word79%'").count() == 0


def test_token_files_round_trip(spark, docs, none, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model, start, expected = Tokenizer.from_file(path), 0, []
    for key, text, _ in sorted(rows(), key=lambda r: r[0]):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    files = token_files.write_tokens(docs, f"{scratch}/a", path, 1, shard_bytes=20_000)
    assert len(files) > 1
    assert sorted(map(tuple, token_files.read_tokens(spark, f"{scratch}/a", files).collect())) == expected
    assert token_files.read_tokens(spark, f"{scratch}/b", token_files.write_tokens(none, f"{scratch}/b", path, 1)).count() == 0


def test_ids_are_those_of_the_given_model(spark, docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    odd = [(60, "  two   blanks  " * 200, "a"), (61, "ab" * 400 + " c" + " " * 900 + "d " + "é☃" * 500, "a"), (62, prose(62, 900) + " ", "a")]
    found = pieces.with_pieces(docs.unionByName(spark.createDataFrame(odd, SCHEMA)), path, giant=700, chunk=300).collect()
    texts = {k: t or "" for k, t, _ in [*rows(), *odd]}
    assert {r.doc_id: r.ids for r in found} == {k: library.encode(t) for k, t in texts.items()}


def unigram_model(path: str) -> bytes:
    """The pieces of a BPE model as a unigram model; its scores are made up for the test."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    with open(path, "rb") as file:
        proto = ModelProto.FromString(file.read())
    normal = sorted((p for p in proto.pieces if p.type == pieces.NORMAL), key=lambda p: -p.score)
    total = np.log(sum(1 / (rank + 2.7) for rank in range(len(normal))))
    for rank, piece in enumerate(normal):
        piece.score = -float(np.log(rank + 2.7) + total)
    proto.trainer_spec.model_type = pieces.UNIGRAM
    return proto.SerializeToString()


def test_chunks_give_the_best_pieces(docs, scratch):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    proto = unigram_model(path)
    with open(unigram := os.path.join(scratch, "unigram.model"), "wb") as file:
        file.write(proto)
    library = SentencePieceProcessor(model_proto=proto)
    found = pieces.with_pieces(docs, unigram, giant=2_000, chunk=300).collect()
    texts = {k: t or "" for k, t, _ in rows()}
    score = lambda ids: sum(library.get_score(i) for i in ids)
    for row in found:
        assert row.exact
        # paths with equal scores may differ
        assert score(row.ids) == pytest.approx(score(library.encode(texts[row.doc_id])), rel=1e-5)
    assert len(found) == len(texts)
