"""The stages that chain into training sequences: each keeps clean documents and their columns, and takes odd rows."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gustline.llm import language_id, packing, quality, simhash, substring_dedup

STAGES = [language_id.keep_known_languages, quality.keep_good_quality, simhash.keep_one_of_each_group, substring_dedup.cut_repeats]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"
WORDS = {
    "en": "the quick brown fox jumps over lazy dogs while rain falls on every hill and nobody minds because summer comes again soon".split(),
    "de": "der schnelle Fuchs springt über faule Hunde während Regen auf jeden Hügel fällt und niemand stört sich weil bald Sommer kommt".split(),
}
TAGALOG = "Ang lahat ng tao ay isinilang na malaya at pantay-pantay sa karangalan at mga karapatan. Sila ay pinagkalooban ng katwiran at budhi."


def prose(rng, lang, size):
    return " ".join(rng.choices(WORDS[lang], k=size))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up prose in two languages with labels: text in capitals is of low quality."""
    rng, folder = random.Random(6), str(tmp_path_factory.mktemp("stages"))
    rows = [(k, prose(rng, lang := "de" if k % 2 else "en", 30 + k % 200), lang, "s", 1) for k in range(300)]
    rows = [(i, t.upper() + "!!" if i % 5 == 1 else t, *rest) for i, t, *rest in rows]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 != 1), 0) for i, *_ in rows], LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def test_unlearned_languages_and_texts_without_letters_go(spark, docs, tables, capsys):
    rng = random.Random(7)
    odd = [(1000, TAGALOG, None), (1001, None, None), (1002, "", "en"), (1003, "123 ...", None), (1004, prose(rng, "de", 60), None), (1005, TAGALOG * 200, None)]
    found = language_id.keep_known_languages(spark, docs.union(spark.createDataFrame([(*r, None, None) for r in odd], SCHEMA)), tables)
    lang = {r.doc_id: r.lang for r in found.collect()}
    assert {i for i in lang if i >= 1000} == {1004} and lang[1004] == "de"
    assert len([i for i in lang if i < 1000]) >= 297 and all(lang[i] == ("de" if i % 2 else "en") for i in lang if i < 1000)
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_every_labelled_text_counts_in_the_language_model(spark):
    """Made-up texts: a word that stands once in each of 800 texts is learned wherever it stands, and all texts are counted."""
    rows = [(k, "filler " * (k % 400) + f"rare{k} common", "en", None, None) for k in range(800)]
    learned = [k for k, *_ in rows if zlib.crc32(str(k).encode()) % 5]
    words = language_id.usual_words(language_id.labelled_texts(spark.createDataFrame(rows, SCHEMA)), 1_000_000)["en"].split()
    assert set(words) == {"filler", "common", *(f"rare{k}" for k in learned)} and words[0] == "filler"


def test_low_quality_goes(spark, docs, tables):
    kept = {r.doc_id for r in quality.keep_good_quality(spark, docs, tables).collect()}
    assert len(kept & {i for i in range(300) if i % 5 == 1}) <= 3 and len(kept) >= 235


def test_one_of_each_group_and_no_repeated_passage_stays(spark, docs, tables):
    texts = {r.doc_id: r.text for r in docs.collect()}
    passage = " ".join(f"w{k}" for k in range(60))
    extra = [(500, texts[7]), (501, texts[8] + " end"), (502, f"alpha beta {passage}"), (503, f"{passage} gamma delta epsilon"), (504, passage), (505, None), (506, "")]
    every = docs.union(spark.createDataFrame([(i, t, "en", "s", 9) for i, t in extra], SCHEMA))
    kept = {r.doc_id for r in simhash.keep_one_of_each_group(spark, every, tables).collect()}
    assert kept >= {7, 8, 502, 503, 505} and not kept & {500, 506}
    cut = {r.doc_id: r for r in substring_dedup.cut_repeats(spark, every, tables).collect()}
    assert cut[503].text.split() == ["gamma", "delta", "epsilon"] and cut[503].n_chars == len(cut[503].text)
    assert cut[502].text == extra[2][1] and cut[7].text == texts[7] and 504 not in cut and 500 not in cut


@pytest.mark.parametrize("stage", STAGES)
def test_filtering_stages_keep_the_columns_and_take_an_empty_table(spark, docs, tables, stage):
    assert stage(spark, docs, tables).columns == docs.columns
    assert stage(spark, docs.where("false"), tables).count() == 0


def test_packed_corpus_holds_whole_long_documents(spark, tables):
    rng = random.Random(8)
    texts = {1: prose(rng, "en", 9000), 2: prose(rng, "de", 4095 * 2), 3: None, 4: "", 5: "the " * 4095, 6: "the " * 4096, **{k: prose(rng, "en", 700) for k in range(7, 40)}}
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], SCHEMA)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(doc_id, k, 4096 * k, len(part), zlib.crc32(part.tobytes())) for k, part in enumerate(np.split(ids, range(4096, len(ids), 4096)))]
    rows = packing.pack_corpus(spark, docs, tables).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length, zlib.crc32(r.ids)) for r in rows) == expected
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)]).tolist()
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096
    counts = np.bincount([r.length for r in rows], minlength=4097)
    assert len(sequences) <= packing.lower_bound(counts, 4096) + 1


def fewest(items, capacity, bins=()):
    """The smallest number of bins, by trying every place for every item."""
    if not items:
        return len(bins)
    options = [fewest(items[1:], capacity, tuple(sorted((*bins[:k], b + items[0], *bins[k + 1 :])))) for k, b in enumerate(bins) if b + items[0] <= capacity]
    return min([*options, fewest(items[1:], capacity, (*bins, items[0]))])


def test_plans_are_the_shortest_and_use_every_piece_once():
    rng = random.Random(9)
    for _ in range(60):
        items = [rng.randrange(1, 31) for _ in range(rng.randrange(7))]
        plan = packing.plan_sequences(np.bincount(items, minlength=31), 30)
        assert sum(times for times, _ in plan) == fewest(items, 30)
        assert sorted(items) == sorted(s for times, parts in plan for s, n in parts for _ in range(n * times))


def test_completion_beats_best_fit_where_lengths_are_alike():
    counts = np.bincount(np.random.default_rng(1).integers(1000, 1700, 3000), minlength=4097)
    assert sum(n for n, _ in packing.plan_sequences(counts, 4096)) < 0.93 * sum(n for n, _ in packing.best_fit(counts, 4096))


def test_texts_reach_python_in_small_batches(spark):
    @F.arrow_udf("bigint")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    quality.scorer(spark, quality.QualityModel(None, [], 1.0))
    texts = spark.range(0, 300, 1, 1).selectExpr("repeat('word ', 20000) AS text")
    assert max(row[0] for row in texts.select(batch_bytes("text")).collect()) < 10_000_000
