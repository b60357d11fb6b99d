"""Groups of spelling variants: each rare word points to the frequent word that is one edit away.

Two words are one edit apart where their common prefix and common suffix together reach the longer length minus one. Words
are laid out as padded matrices of code points and compared block against block. Only words that can be that close share
a block: the place of the edit falls into some span of a few code points, so all that lies before and behind that span is
equal. As words are distinct, a block holds no more of them than its span has spellings, whatever the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.storage import materialize

#: Runs of basic and Latin-1 letters.
LETTERS = r"[A-Za-zÀ-ÿ]"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Distinct words counted in a task before their counts are handed on.
COUNTED = 1 << 18
#: Pairs compared in one go.
PAIRS = 1 << 17


def count_words(docs: DataFrame, letters: str = LETTERS, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n): runs of `letters` in all texts, A-Z lower-cased, of at least `least_length` code points and occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, seen = re.compile(f"{letters}{{{least_length},}}"), Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                seen.update(run.findall((text.as_py() or b"").translate(LOWER).decode()))
                if len(seen) > COUNTED:
                    yield counted(seen)
                    seen.clear()
        yield counted(seen)

    def counted(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def blocks(words: DataFrame, span: int) -> DataFrame:
    """Each word once per block: blocks are told apart by the longer length of their pairs, the span's number and a key."""
    longer = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer")
    spans = words.select("word", "n", longer).select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("longer") - 1) / span).cast("int"))).alias("span"))
    head = F.substring("word", F.lit(1), F.col("span") * span)
    tail = F.right("word", F.greatest(F.col("longer") - (F.col("span") + 1) * span, F.lit(0)))
    return spans.select(F.xxhash64("longer", "span", head, tail).alias("key"), "longer", "span", "n", "word")


def whole_blocks(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that cut no block apart, with the bounds of the blocks in each."""
    held: list[pa.RecordBatch] = []

    def bounds(table: pa.Table) -> np.ndarray:
        columns = [table.column(k).to_numpy() for k in keys]
        changes = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        return np.concatenate([[0], np.flatnonzero(changes) + 1, [table.num_rows]])

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*held, batch])
        cuts = bounds(table)
        if len(cuts) > 2:
            yield table.slice(0, int(cuts[-2])), cuts[:-1]
            held = table.slice(int(cuts[-2])).to_batches()
        else:
            held.append(batch)
    if held:
        table = pa.Table.from_batches(held)
        yield table, bounds(table)


def single_edits(words: list[str], longer: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs (a, b) of row numbers, a < b, of words in one block that are one edit apart, and the place of the edit.

    `longer` is the length that the longer word of a block's pairs must have.
    """
    text = np.array(words, dtype=str)
    size = np.char.str_len(text)
    left = text.view(np.uint32).reshape(len(text), -1)
    right = np.take_along_axis(left, (np.arange(left.shape[1]) + size[:, None]) % left.shape[1], 1)[:, ::-1]
    after = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(text)) - 1
    total = np.concatenate([[0], np.cumsum(after)])
    low = 0
    while low < len(text):
        high = max(low + 1, int(np.searchsorted(total, total[low] + PAIRS, "right")) - 1)
        each = after[low:high]
        a = np.repeat(np.arange(low, high), each)
        b = a + 1 + np.arange(len(a)) - np.repeat(total[low:high] - total[low], each)
        fits = (np.maximum(size[a], size[b]) == longer[a]) & (np.abs(size[a] - size[b]) < 2)
        a, b = a[fits], b[fits]
        prefix = (left[a] != left[b]).argmax(1)
        near = prefix + (right[a] != right[b]).argmax(1) >= longer[a] - 1
        yield a[near], b[near], prefix[near]
        low = high


def near_words(words: DataFrame, span: int = 2) -> DataFrame:
    """Per word of `words` (word, n; distinct) how many are one edit away, and the one of largest n (ties: the smallest).

    Returns word, n, n_near, near and near_n. An edit is one inserted, deleted or replaced code point.
    """
    order = ["key", "longer", "span", F.desc("n"), "word"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_blocks(batches, ["key", "longer", "span"]):
            shared = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
            table, sizes = table.filter(pa.array(shared)), np.diff(bounds)
            if not table.num_rows:
                continue
            number, best = np.zeros(table.num_rows, np.int64), np.full(table.num_rows, table.num_rows)
            longer, place = table.column("longer").to_numpy(), table.column("span").to_numpy()
            for a, b, edit in single_edits(table.column("word").to_pylist(), longer, np.concatenate([[0], np.cumsum(sizes[sizes > 1])])):
                own = edit // span == place[a]
                for one, other in ((a[own], b[own]), (b[own], a[own])):
                    number += np.bincount(one, minlength=len(number))
                    np.minimum.at(best, one, other)
            found = np.flatnonzero(number)
            word, n, other = table.column("word"), table.column("n"), best[found]
            columns = [word.take(found), n.take(found), pa.array(number[found]), word.take(other), n.take(other)]
            yield from pa.table(columns, ["word", "n", "n_near", "near", "near_n"]).to_batches()

    placed = blocks(words, span).repartition("key").sortWithinPartitions(*order)
    found = placed.mapInArrow(compare, "word string, n bigint, n_near bigint, near string, near_n bigint")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    every = found.unionByName(words.select("word", "n"), allowMissingColumns=True)
    merged = every.groupBy("word", "n").agg(F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"), best.alias("best"))
    return merged.select("word", "n", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def last_forms(links: DataFrame) -> DataFrame:
    """(word, root): where the links (word, form) lead in the end. Each round doubles the distance that links reach."""
    reached = materialize(links.select("word", F.col("form").alias("root")))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(reached.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, times: int = 10, letters: str = LETTERS, least_length: int = 7) -> DataFrame:
    """Words of all texts with the form that each is a variant of: word, form, root, n, n_near, form_n.

    Of the words one edit away the most frequent is a word's form if it occurs at least `times` as often; otherwise the
    word stands for itself and `form` is null. `root` follows forms to the last. Null and empty texts have no words,
    repeated rows count each.
    """
    words = materialize(count_words(docs, letters, least_length))
    is_form = F.col("near_n") >= times * F.col("n")
    found = near_words(words).select("word", "n", "n_near", F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"))
    found = materialize(found)
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
