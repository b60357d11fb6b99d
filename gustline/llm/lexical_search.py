"""Ranked lexical search of a set of items over all documents, without an index of the documents.

The terms of all items make one Aho-Corasick automaton, in which every term stands between two spaces. Texts are folded
so that all that separates terms is a space; one walk over a text then counts every item's terms at once, whole terms
only. What the walk finds is kept per document, as document frequencies are known only after all texts are read; then
each document's term weights are added up for the items that hold them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.storage import materialize

#: Bytes of terms: digits, letters and all that is not ASCII. Capitals A-Z are lower-cased, the other bytes separate terms.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Sums of term weights that are held at once while documents are scored.
CELLS = 1 << 20


def terms(text: str | None) -> list[bytes]:
    """All terms of a text in order, repeats included."""
    return (text or "").encode().translate(FOLD).split()


class ItemTerms:
    """Items by number and the distinct terms that they hold: `items[first[t]:first[t + 1]]` have term `t`."""

    def __init__(self, texts: dict[int, list[str]]):
        holders: dict[bytes, list[int]] = {}
        for item, parts in enumerate(texts.values()):
            for term in sorted({t for part in parts for t in terms(part)}):
                holders.setdefault(term, []).append(item)
        self.ids = np.array(list(texts), np.int64)
        self.terms = list(holders)
        self.first = np.concatenate([[0], np.cumsum([len(x) for x in holders.values()])]).astype(np.int64)
        self.items = np.array([item for held in holders.values() for item in held], np.int64)

    def automaton(self) -> ahocorasick.Automaton:
        """Finds each term between two spaces; neighbouring terms share theirs. One character stands for one byte.

        A line break, which folded texts never have, keeps it valid where there is no term.
        """
        found = ahocorasick.Automaton()
        found.add_word("\n", -1)
        for k, term in enumerate(self.terms):
            found.add_word(f" {term.decode('latin-1')} ", k)
        found.make_automaton()
        return found


def count_terms(docs: DataFrame, items: ItemTerms) -> DataFrame:
    """Per document its number of terms `n`, the item terms in it and how often each occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    ints = pa.list_(pa.int32())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, number = shared.value.automaton(), itemgetter(1)
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1).cast(pa.large_binary()):
                folded = (text.as_py() or b"").translate(FOLD)
                sizes.append(len(folded.split()))
                found.append(Counter(map(number, automaton.iter(f" {folded.decode('latin-1')} "))))
            lists = [pa.array([list(f) for f in found], ints), pa.array([list(f.values()) for f in found], ints)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "term", "tf"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, "doc_id bigint, n bigint, term array<int>, tf array<int>")


class Best:
    """The `top` highest-scoring documents per item among those added so far."""

    def __init__(self, top: int, items: int):
        self.top, self.bar = top, np.ones(items, np.int64)
        self.held = np.zeros((3, 0), np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """`scores` has a row per document and a column per item; only scores that may still rank are kept."""
        row, item = np.nonzero(scores >= self.bar)
        self.held = np.concatenate([self.held, [item, scores[row, item], docs[row]]], 1)
        if self.held.shape[1] > 4 * self.top * len(self.bar):
            self.settle()

    def settle(self) -> np.ndarray:
        item, score, doc = self.held
        order = np.lexsort([doc, -score, item])
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self.held = self.held[:, order[rank < self.top]]
        last = rank == self.top - 1
        self.bar[item[last]] = score[order][last]
        return self.held


def score_documents(counted: DataFrame, items: ItemTerms, weights: np.ndarray, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """(item_id, doc_id, score) of every document that is among the `top` of its task for that item."""
    shared = counted.sparkSession.sparkContext.broadcast((items, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        best, width = Best(top, len(items.ids)), np.diff(items.first)
        for batch in batches:
            docs, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            length = 50 + (50 * n * n_docs) // n_terms
            ends = np.concatenate([[0], np.cumsum(batch.column(2).value_lengths().to_numpy())])
            term, tf = (batch.column(k).flatten().to_numpy().astype(np.int64) for k in (2, 3))
            gain = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * np.repeat(length, np.diff(ends))))
            cells = np.concatenate([[0], np.cumsum(width[term])])[ends] + np.arange(len(ends)) * len(items.ids)
            low = 0
            while low < len(docs):
                high = max(low + 1, int(np.searchsorted(cells, cells[low] + CELLS, "right")) - 1)
                own = slice(ends[low], ends[high])
                each = width[term[own]]
                total = np.cumsum(each)
                holder = items.items[np.arange(each.sum()) + np.repeat(items.first[term[own]] - total + each, each)]
                row = np.repeat(np.arange(high - low), np.diff(ends[low : high + 1]))
                scores = np.zeros((high - low, len(items.ids)), np.int64)
                np.add.at(scores.reshape(-1), np.repeat(row, each) * len(items.ids) + holder, np.repeat(gain[own], each))
                best.add(docs[low:high], scores)
                low = high
        item, points, doc = best.settle()
        yield pa.RecordBatch.from_arrays([pa.array(items.ids[item]), pa.array(doc), pa.array(points)], ["item_id", "doc_id", "score"])

    return counted.where("n > 0").mapInArrow(score, "item_id bigint, doc_id bigint, score bigint")


def search_block(docs: DataFrame, items: ItemTerms, top: int) -> DataFrame:
    """Rank all documents for items whose terms fit one automaton."""
    counted = materialize(count_terms(docs, items))
    totals = counted.where("n > 0").agg(F.count("n"), F.sum("n")).first()
    n_docs, n_terms = int(totals[0]), int(totals[1] or 1)
    weights = np.zeros(len(items.terms), np.int64)
    for term, df in counted.select(F.explode("term")).groupBy("col").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    return score_documents(counted, items, weights, n_docs, n_terms, top)


def search(docs: DataFrame, items: DataFrame, top: int = 50, block_bytes: int = 1 << 23) -> DataFrame:
    """The `top` best documents (doc_id, text) for each item (item_id, text): item_id, rank from 1, doc_id, score.

    A term weighs more the fewer documents have it, and an occurrence less the longer the document and the more often the
    term occurs there. Equal scores rank by doc_id; documents that share no term with an item are not listed for it.
    Null texts have no terms. Rows without an id are left out, repeated documents are ranked each, and items with one id
    count as one item with the terms of all.

    Items are searched in blocks of about `block_bytes` of text, so that an automaton stays small however many there are.
    """
    docs, items = docs.where("doc_id is not null"), items.where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = []
    for block in range(blocks):
        texts: dict[int, list[str]] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").sort("item_id", "text").collect():
            texts.setdefault(item, []).append(text)
        found.append(search_block(docs, ItemTerms(texts), top))
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.union(more)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents nearest in wording to each benchmark item: where its text may have leaked into the corpus."""
    return search(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
