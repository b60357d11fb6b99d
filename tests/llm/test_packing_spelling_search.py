"""Group packing, spelling variants and lexical search against plain Python versions, on small made-up documents."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from gustline.llm import group_packing, lexical_search, spelling

SCHEMA = "doc_id bigint, text string, lang string, term string, n bigint, word string, group string"


def make_texts():
    """Made-up documents: rare and common words, odd rows, one text far longer than a sequence, and a repeated row."""
    rng = random.Random(11)
    words = [f"{a}{b}" for a in "ka lo MI nu Té x9".split() for b in "ra so Ti 漢 wu".split()]
    texts = [(k, " ,-\n"[k % 4].join(rng.choices(words[: 3 + k % 27], k=1 + 7 * k % 90))) for k in range(80)]
    texts += [(90, None), (91, ""), (92, " .,! "), (93, "kara " * 9001), (94, "karaso kara\x00so"), (95, "KARA")]
    return [*texts, texts[5]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "xx", "clash", 5, "clash", "clash") for i, t in make_texts()], SCHEMA).repartition(5)


def test_packed_groups_hold_every_token_once_with_little_padding(spark, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for i, t in make_texts()}
    rows = group_packing.pack_documents(docs, capacity=256, group_bytes=1 << 13).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append((r.start, bytes(r.ids), r.length, r.doc_tokens))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    copies = Counter(i for i, _ in make_texts())
    for doc_id, ids in whole.items():
        parts = sorted(by_doc[doc_id])
        assert {p[3] for p in parts} == {len(ids) // 4} and all(len(p[1]) == 4 * p[2] for p in parts)
        if copies[doc_id] == 1:
            assert b"".join(p[1] for p in parts) == ids and [p[0] for p in parts] == [0, *np.cumsum([p[2] for p in parts])[:-1]]
    for parts in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(parts)]).tolist()
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]]
        assert 240 <= ends[-1] <= 256 or ends[-1].bit_count() == 1
    assert sum(r.length for r in rows) == sum(len(whole[i]) // 4 for i, _ in make_texts())


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    rng = np.random.default_rng(3)
    for sizes in (rng.integers(1, 101, 300), np.array([60, 50, 40, 50]), np.full(9, 51), np.array([100])):
        room, expected = [100] * len(sizes), {}
        for piece in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
            expected[piece] = next(b for b, free in enumerate(room) if free >= sizes[piece])
            room[expected[piece]] -= sizes[piece]
        assert group_packing.first_fit_decreasing(sizes, 100).tolist() == [expected[k] for k in range(len(sizes))]


def edits(word, letters):
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return near - {word}


def test_spelling_variants_follow_the_most_frequent_near_word(spark):
    rng, letters = random.Random(5), "abÉ"
    counts = {"".join(rng.choices(letters, k=rng.randrange(7, 9))): int(10 ** rng.uniform(0, 3)) for _ in range(500)}
    counts |= {"surprise": 2, "surprize": 30, "surprizes": 400, "aaaaaaa": 3, "aaaaaaaa": 40, "short": 50, "ohnepaar": 7}
    folded = Counter()
    for word, n in counts.items():
        folded["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word)] += n
    texts = [" ".join([w] * (n // 2)) + "7" + (w.upper() if w.isascii() else w) + "漢" + " ".join([w] * (n - n // 2 - 1)) for w, n in counts.items()]
    docs = spark.createDataFrame([(t, "x", "y") for t in [*texts, None, "", "1234567"]], "text string, word string, near string").repartition(4)
    words = {w: n for w, n in folded.items() if len(w) >= 7 and n > 1}
    form, expected = {}, []
    for word, n in words.items():
        near = [w for w in edits(word, "abcdefghijklmnopqrstuvwxyzÉé") if w in words]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        form[word] = (len(near), best if best and words[best] >= 10 * n else None)
    for word, n in words.items():
        root = word
        while form[root][1]:
            root = form[root][1]
        expected.append((word, form[word][1] or "", root, n, form[word][0], words.get(form[word][1], 0)))
    found = spelling.spelling_variants(docs).collect()
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found) == sorted(expected)
    assert ("surprise", "surprize", "surprizes", 2, 1, 30) in expected and sum(r[4] > 3 for r in expected) > 20


def test_blocks_cut_by_batches_stay_whole(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        words = spark.createDataFrame([(f"prefix{a}{b}", 5) for a in "abcd" for b in "abcd"], "word string, n bigint")
        assert {(r.n_near, r.near_n) for r in spelling.near_words(words).collect()} == {(6, 5)}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def ranked(docs, items, top):
    """Every document scored for every item by the rule itself."""
    def terms(text):
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)

    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df, rows = Counter(t for _, c in counts for t in c), []
    for item, text in items:
        scored = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // length
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in set(terms(text)) & set(c)}
            scored.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items()), doc))
        rows += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(s for s in scored if s[0] < 0)[:top])]
    return rows


@pytest.mark.parametrize("block_bytes, cells", [(1 << 23, 1 << 20), (16, 7)])
def test_search_ranks_all_documents(spark, docs, monkeypatch, block_bytes, cells):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    items = [(1, "kara, KARA losó 漢"), (2, "x9wu mi漢 Téra"), (3, "absent"), (4, ""), (5, "ra so"), (-6, "lora-MIso karaso")]
    table = spark.createDataFrame([(i, t, "x") for i, t in [*items, (7, None)]], "item_id bigint, text string, doc_id string")
    found = lexical_search.search(docs, table, top=12, block_bytes=block_bytes).collect()
    expected = ranked(make_texts(), items, 12)
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 30


def test_empty_tables(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([(1, "kara")], "item_id bigint, text string")
    assert group_packing.pack_documents(none).count() == 0
    assert spelling.spelling_variants(none).count() == 0
    assert lexical_search.search(none, items).count() == 0
    assert lexical_search.search(docs, items.where("false")).count() == 0
