"""Each corpus operator against a plain Python version of its rule, on small made-up documents with odd rows."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gustline.llm import language_id, minhash, neighbours, packing, pieces, quality, sharding, simhash, substring_dedup, token_files
from gustline.llm.storage import new_folder
from gustline.llm.tokens import WordEncoder, default_tokenizer

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, words string"
WORDS = {"en": "the quick brown fox jumps over lazy dogs while rain falls on every hill".split(), "de": "der schnelle Fuchs springt über faule Hunde während Regen auf Hügel fällt".split()}


def make_rows():
    """Made-up prose in two languages with copies, near copies, a shared passage, runs, nulls and a repeated row."""
    rng, texts = random.Random(4), []
    passage = " ".join(f"w{k}" for k in range(40))
    for k in range(60):
        lang = "de" if k % 3 == 0 else "en"
        texts.append((" ".join(rng.choice(WORDS[lang]) for _ in range(rng.randrange(5, 120))), lang))
    texts += [(texts[3][0], "de"), (texts[5][0] + " end", "en"), ("start " + passage + " here", "en"), (passage.replace(" ", "\n"), "en")]
    texts += [(None, None), ("", "en"), ("   ", None), ("!!! 42", "en"), ("na " * 3000, "en"), ("漢字 é " * 20, None), ("A", "de")]
    rows = [(7 * k - 20, t, lang, None, None, 0.5, "clash") for k, (t, lang) in enumerate(texts)]
    return [*rows, rows[3]]


@pytest.fixture(scope="module")
def tables(spark):
    folder = new_folder(spark)
    rows = make_rows()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(k % 4 > 0), 0) for k, r in enumerate(rows[:60])]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark):
    folder = new_folder(spark)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def test_languages(spark, tables):
    found = {r.doc_id: r for r in language_id.document_languages(spark, tables).collect()}
    for doc_id, text, lang, *_ in make_rows()[:60]:
        assert found[doc_id].lang_pred == lang and 0 <= found[doc_id].score <= 1
        assert found[doc_id].held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
    for doc_id, text, *_ in make_rows():
        assert (found[doc_id].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))


def test_quality_scores_whole_table_and_learns_capitals():
    rng = np.random.default_rng(0)
    model = quality.WordVectors()
    good = [" ".join(rng.choice(WORDS["en"], 30)) for _ in range(150)]
    import pyarrow as pa

    texts = pa.array([*good, *[t.upper() + "!!" for t in good]])
    model.learn(texts)
    features, marks = model.pool(texts), np.repeat([1, 0], 150)
    net = quality.QualityModel(model, *quality.fit_network(features[::2], marks[::2]))
    assert ((net.score(texts)[1::2] > 0.5) == (marks[1::2] > 0)).mean() > 0.95
    assert np.isfinite(net.score(pa.array([None, "", "x"], pa.string()))).all()


def test_token_files_and_packing(spark, tables):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = sorted((r[0], r[1] or "") for r in make_rows())
    ids = [tokenizer.encode(t, add_special_tokens=False).ids for _, t in docs]
    start, expected = 0, []
    for (doc_id, _), own in zip(docs, ids):
        expected.append((doc_id, start, len(own) + 1, zlib.crc32(np.array([*own, 2], "<u4").tobytes())))
        start += len(own) + 1
    assert sorted(map(tuple, token_files.token_file_contents(spark, tables).collect()), key=lambda r: r[1]) == expected
    packed = packing.packed_documents(spark, tables).collect()
    assert sum(r.length for r in packed) == start
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [a for a, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(sequences) == -(-start // 4096)


def test_words_encoded_apart_equal_whole_texts():
    encoder = WordEncoder(default_tokenizer())
    texts = ["Rock, paper; SCISSORS!", "don't, IT'S. end.", "H\u0331, \u0130.", "a.b, c.,d x1, (see)", "\x01 a,\x0bb", "wait...", "", " , ", "caf\u00e9, 3.5, no\u00a0break,"]
    for low, high, ids, first in encoder.encode(pa.array([*texts, None]), 2):
        for row in range(low, high):
            want = encoder.tokenizer.encode([*texts, ""][row], add_special_tokens=False).ids
            assert ids[first[row - low] : first[row - low + 1]].tolist() == [*want, 2]


def test_bin_completion_beats_best_fit():
    counts = np.zeros(11, int)
    counts[[6, 5, 4, 3, 2]] = 0, 2, 2, 2, 3  # 30 tokens: 5+5, 4+4+2, 3+3+2+2, where best fit pairs 5+5, 4+4, ...
    plan = packing.plan_sequences(counts, 10)
    assert sum(times for times, _ in plan) == 3


def test_elias_fano_round_trip():
    for values in ([], [0], [5, 5, 2**62], sorted(random.Random(1).choices(range(10**7), k=900))):
        coded = token_files.EliasFano.from_bytes(token_files.EliasFano.encode(np.array(values, np.uint64)).to_bytes())
        assert coded.values().tolist() == values == [coded.select(i) for i in range(len(values))]


def test_passages_of_earlier_documents_go(spark, tables):
    docs, least = [(r[0], words(r[1])) for r in make_rows()], {}
    for doc_id, w in docs:
        for k in range(len(w) - 12):
            least[tuple(w[k : k + 13])] = min(doc_id, least.get(tuple(w[k : k + 13]), doc_id))
    expected = []
    for doc_id, w in docs:
        gone = [False] * len(w)
        for k in range(len(w) - 12):
            if least[tuple(w[k : k + 13])] < doc_id:
                gone[k : k + 13] = [True] * 13
        expected.append((doc_id, len(w), sum(gone), hashlib.sha256(b" ".join(x for x, g in zip(w, gone) if not g)).hexdigest()))
    assert sum(r[2] for r in expected) > 50
    assert sorted(map(tuple, substring_dedup.documents_without_repeats(spark, tables).collect())) == sorted(expected)


def test_near_duplicate_groups(spark, tables):
    def bits(text):
        w = words((text or "").encode().lower().decode())
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[k : k + 3]), 42) for k in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r[0]: bits(r[1]) for r in make_rows()}
    group = {d: d for d in prints}
    for _ in prints:
        group = {d: min(group[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 3) for d in prints}
    found = simhash.document_groups(spark, tables).collect()
    assert sorted(map(tuple, found)) == sorted((r[0], f"{prints[r[0]]:016x}", group[r[0]]) for r in make_rows())


def test_large_group_of_near_fingerprints_stays_linked(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    rows = [(k, (1 << 62) | k) for k in range(200)]
    links = simhash.near_links(spark.createDataFrame(rows, "node bigint, fingerprint bigint"), 3)
    assert {r.component for r in simhash.components(links).collect()} == {0}


def test_near_fingerprints_that_differ_in_the_top_bit_are_linked(spark):
    top, pairs = -(1 << 63), [(0, 1), (255 << 20, 1 << 30), (255 << 40, 3 << 9)]
    rows = [(2 * k + side, (low ^ change ^ top) if side else low) for k, (low, change) in enumerate(pairs) for side in (0, 1)]
    links = simhash.near_links(spark.createDataFrame(rows, "node bigint, fingerprint bigint"), 3)
    assert {tuple(sorted(r)) for r in links.collect()} == {(0, 1), (2, 3), (4, 5)}
    node, bits = np.arange(3), np.array([0, 1 | top, 6 | top])
    assert simhash.forest(node, bits, 3).tolist() == [[0, 1], [0, 2]]


def test_shards_are_even_and_keep_copies_together(spark, tables):
    found = sharding.sharded_documents(spark, tables).collect()
    by_shard = {s: sorted(r.slot for r in found if r.shard == s) for s in range(8)}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1 and len(found) == len(make_rows())
    texts = [r[1] for r in make_rows()]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in make_rows())
    for copied in {t for t in texts if t and texts.count(t) > 1}:
        assert len({r.shard for r in found if r.text_crc32 == zlib.crc32(copied.encode())}) == 1


def test_small_groups_stay_whole_beside_one_that_exceeds_a_shard(spark):
    groups = [0] * 400 + [1 + k // 2 for k in range(400)] + [1000 + k // 3 for k in range(300)]
    docs = spark.createDataFrame([(k, "a", "b", -1) for k in range(1200)], "node bigint, shard string, lead string, members int")
    links = spark.createDataFrame(list(enumerate(groups)), "node bigint, group bigint")
    found = sharding.shard_documents(docs.transform(sharding.materialize), links).collect()
    shard = {r.node: r.shard for r in found}
    assert {(r.lead, r.members) for r in found} == {("b", -1)}
    assert sorted(Counter(shard.values()).values()) == [150] * 8
    places = {}
    for node, group in enumerate(groups):
        places.setdefault(group, set()).add(shard[node])
    assert [g for g, found in places.items() if g and len(found) > 1] == []


def test_fingerprints_estimate_shared_shingles(spark, tables):
    docs = sorted({(r[0], r[1] or "") for r in make_rows()})
    found = {r.doc_id: r for r in minhash.document_fingerprints(spark, tables).collect()}
    for k, (doc_id, text) in enumerate(docs):
        after, half, row = docs[(k + 1) % len(docs)][1], len(text) // 2, found[doc_id]
        if doc_id == make_rows()[3][0] or k + 1 < len(docs) and docs[k][0] == make_rows()[3][0]:
            continue  # a repeated row is its own next document
        edited = text[: len(text) - half] + after[:half]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in map(words, (text, edited))]
        assert abs(row.near_edited - len(sets[0] & sets[1]) / len(sets[0] | sets[1])) < 0.25


def test_far_off_ids_leave_the_order_spread_over_tasks(spark):
    ids = [*range(400), 1 << 60]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        paired = minhash.with_next(spark.createDataFrame([(k,) for k in ids], "doc_id bigint"), ["doc_id"])
        rows = paired.select("doc_id", "next.doc_id", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((a, b) for a, b, _ in rows) == list(zip(ids, [*ids[1:], ids[0]]))
    assert max(Counter(task for *_, task in rows).values()) < 200


def test_piece_segmentations_are_the_best_and_decode(spark, tables):
    model = pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 4)

    def ways(text):
        if not text:
            return [0.0]
        return sorted((model.scores[text[:k]][0] + s for k in range(1, len(text) + 1) if text[:k] in model.scores for s in ways(text[k:])), reverse=True)

    for word in ("", "a", "hello", "falling"):
        assert [s for s, _ in model.segment(word)] == pytest.approx(ways("▁" + word)[:4])
    found = sorted((r.doc_id, r.decoded_crc32) for r in pieces.document_pieces(spark, tables).collect())
    assert found == sorted((r[0], zlib.crc32((r[1] or "").encode())) for r in make_rows())


def test_long_text_without_spaces_needs_little_memory():
    model = pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 4)
    rng = random.Random(8)
    for text in ("".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789\t") for _ in range(8000)), "ab" * 4000):
        tracemalloc.start()
        found = model.segment(text)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 60e6
        assert len({ids for _, ids in found}) == 4 and [s for s, _ in found] == pytest.approx(sorted((s for s, _ in found), reverse=True))
        assert all(model.decode(np.array(ids)) == text for _, ids in found)


def test_words_solved_together_equal_words_solved_alone():
    model = pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 4)
    words = ["", "a", "the", "internationally", "x\ny", "▁▁", "a▁b", "né", "漢字かな", "🙂🙂", "\x00", "aaaaaaaaaaaa", "Zq9#;%"]
    for (word, score, gap, ids), alone in zip(model.solve_together(words), map(model.solve, words), strict=True):
        assert (word, ids) == (alone[0], alone[3])
        assert (score, gap) == pytest.approx(alone[1:3])


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    rows = [(k, v.tolist()) for k, v in enumerate(rng.normal(size=(300, 6)))] + [(k, [1.0] * 6) for k in range(300, 340)]
    odd = [(400, None), (500, [0.0] * 6), (600, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (700, [float("nan")] * 6), (800, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, vector array<double>")
    found = {}
    for r in sorted(neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0")).collect()):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    x = np.array([v for _, v in rows])
    assert set(found) == {0, 100, 200, 300}
    for query, near in found.items():
        distance = np.sqrt(((x - x[query]) ** 2).sum(1))
        assert near == sorted((d, k) for k, d in enumerate(distance) if k != query)[:10]


def brute_neighbours(x, query, k=10):
    distance = np.sqrt(((x - x[query]) ** 2).sum(1))
    return [v for _, v in sorted((d, v) for v, d in enumerate(distance) if v != query)[:k]]


@pytest.mark.parametrize("spread, most, piece", [(0.05, 0.05, 4096), (5.0, 0.7, 3)])
def test_search_looks_at_as_many_vectors_as_it_needs(spark, monkeypatch, spread, most, piece):
    monkeypatch.setattr(neighbours, "SLICE", piece)
    rng = np.random.default_rng(6)
    x = np.repeat(rng.normal(size=(150, 12)), 40, axis=0) + spread * rng.normal(size=(6000, 12))
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id bigint, vector array<double>")
    looked, needed = [], neighbours.entries_needed
    monkeypatch.setattr(neighbours, "entries_needed", lambda *a: looked.append(needed(*a)) or looked[-1])
    found = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), least=50).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = [len(found[q] & set(brute_neighbours(x, q))) for q in range(0, 6000, 50)]
    assert all(len(near) == 10 for near in found.values()) and sum(hits) / (10 * len(hits)) >= 0.9
    assert looked[0] < most * len(x)


def test_cells_are_visited_nearest_first():
    rng = np.random.default_rng(1)
    a, b, entries = rng.random(7), rng.random(5), rng.integers(0, 3, 35)
    order = [c for c in np.argsort((a[:, None] + b).ravel(), kind="stable").tolist() if entries[c]]
    assert neighbours.visit([a, b], entries, 10**9) == order
    some = neighbours.visit([a, b], entries, 8)
    assert some == order[: len(some)] and entries[some[:-1]].sum() < 8 <= entries[some].sum()


def test_no_neighbours_in_an_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id bigint, vector array<double>")
    assert neighbours.nearest(vectors, vectors).count() == 0


@pytest.mark.parametrize("query", [language_id.document_languages, quality.document_quality, token_files.token_file_contents, packing.packed_documents, substring_dedup.documents_without_repeats, simhash.document_groups, sharding.sharded_documents, minhash.document_fingerprints, pieces.document_pieces])
def test_empty_table(spark, empty, query):
    assert query(spark, empty).count() == 0
