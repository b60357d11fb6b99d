"""Removal of passages that an earlier document already has, found by recompression.

Rounds of recompression rename a text: a run of one symbol becomes a symbol, then each pair whose first symbol falls in
one half of the alphabet and whose second in the other. Names are hashes of what they stand for, so all tasks give the
same passage the same inner symbols wherever it stands; only symbols near its ends depend on what surrounds it. Each
window of words therefore holds a high-level symbol that equal windows share, and the one with the smallest hash speaks
for it. Symbols seen once rule out nearly all windows; the rest are verified on a 64-bit hash of all their words.

Documents are dealt into parts of bounded size. A part sends its names, packed, to buckets; a bucket answers with those
that are shared; the part then does the same with the windows left. Groups of copies thus cost a name per part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.llm.words import WordHasher, find_words, scramble, text_bytes

WINDOW = 13
#: Words before and after a symbol's start that settle it after two rounds, if it has no long run near.
BEFORE, AFTER = 3, 7
FAR = 1 << 40
NONE = np.uint64(2**64 - 1)
PART_BYTES = 3 << 20
BUCKET_BYTES = 24 << 20
HASHER = WordHasher(21)


def compress(name: np.ndarray, text: np.ndarray, start: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """One round over all symbols: runs, then pairs. `left` and `right` bound the words that a symbol depends on."""
    fresh = np.ones(len(name), bool)
    fresh[1:] = (name[1:] != name[:-1]) | (text[1:] != text[:-1])
    head = np.flatnonzero(fresh)
    base, text, start = name[head], text[head], start[head]
    count = np.diff(np.append(head, len(name)))
    same = text[1:] == text[:-1]
    left, right = left[head - 1], right[np.append(head[1:], 0)]
    left[0], right[-1] = -FAR, FAR
    left[1:][~same], right[:-1][~same] = -FAR, FAR
    name = np.where(count > 1, scramble(base + count.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), base)
    second = (scramble(base ^ np.uint64(0x5851F42D4C957F2D)) & np.uint64(1)).astype(bool)
    pair = np.append(~second[:-1] & second[1:] & same, False)
    at = np.flatnonzero(pair)
    name[at] = scramble(name[at] * np.uint64(3) + name[at + 1])
    right[at] = right[at + 1]
    keep = np.append(True, ~pair[:-1])
    return name[keep], text[keep], start[keep], left[keep], right[keep]


def spans_hash(words: np.ndarray, length: int, factor: int) -> np.ndarray:
    """A hash of every `length` words in a row."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out *= np.uint64(factor)
        out += words[k : k + n]
    return scramble(out)


class Windows:
    """All windows of a part's texts: first word `at`, row of the text, and hashes of their words."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = text_bytes(texts)
        self.starts, self.ends, self.first = find_words(self.data, self.offsets)
        self.words = HASHER(self.data, self.starts, self.ends)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        n = max(0, len(self.words) - WINDOW + 1)
        self.at = np.flatnonzero(self.text[:n] == self.text[WINDOW - 1 :]) if n else np.zeros(0, np.int64)
        self.whole = spans_hash(self.words, WINDOW, 0xD1342543DE82EF95)[self.at]

    def names(self) -> np.ndarray:
        """For each window, the name of its smallest inner symbol with the words around it; else the window's own hash."""
        if not len(self.at):
            return self.whole
        place = np.arange(len(self.words))
        symbols = (self.words, self.text, place, place, place + 1)
        for _ in range(2):
            symbols = compress(*symbols)
        name, _, start, left, right = symbols
        settled = (left >= start - BEFORE) & (right <= start + AFTER)
        rank = np.full(len(self.words) + WINDOW, NONE)
        rank[start[settled]] = scramble(name[settled])
        least, where = rank[self.at + BEFORE], np.zeros(len(self.at), np.int64)
        for k in range(1, WINDOW - AFTER - BEFORE + 1):
            other = rank[self.at + BEFORE + k]
            where[other < least] = k
            least = np.minimum(least, other)
        around = spans_hash(self.words, BEFORE + AFTER, 0xDA942042E4DD58B5)
        return np.where(least == NONE, self.whole, around[self.at + where])


def blobs(part: int, bucket: np.ndarray, columns: list[np.ndarray]) -> pa.Table:
    """Rows (bucket, part, data): the columns of each bucket's entries, one after another."""
    order = np.argsort(bucket, kind="stable")
    sorted_bucket, columns = bucket[order], [c[order] for c in columns]
    cuts = np.flatnonzero(np.diff(sorted_bucket, prepend=-1, append=-1)) if len(order) else np.zeros(1, np.int64)
    data = [b"".join(c[a:b].tobytes() for c in columns) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
    return pa.table({"bucket": pa.array(sorted_bucket[cuts[:-1]].astype(np.int64)), "part": pa.array(np.full(len(data), part, np.int64)), "data": pa.array(data, pa.binary())})


BLOBS = "bucket bigint, part bigint, data binary"
SHORT = 5


def short(values: np.ndarray) -> np.ndarray:
    """The top 40 bits as rows of five bytes."""
    return np.ascontiguousarray((values >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SHORT])


def long(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // SHORT, 8), np.uint8)
    wide[:, :SHORT] = np.frombuffer(data, np.uint8).reshape(-1, SHORT)
    return wide.view("<u8").ravel()


def names_to_send(windows: Windows, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Names in the order they are sent, twice if a part has them twice, and the bucket of each."""
    names, count = np.unique(windows.names(), return_counts=True)
    names = np.repeat(names, np.minimum(count, 2))
    bucket = (names & np.uint64(0xFFFFFF)).astype(np.int64) % buckets
    order = np.argsort(bucket, kind="stable")
    return names[order], bucket[order]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every word that a window of 13 words covers which also starts in a document with a smaller doc_id.

    Returns the columns of `docs` with `text` cut, then `__words` and `__removed`. Windows are judged on the input. Kept
    words keep the white space after them; an untouched text, or null, stays as it is. Rows that share a doc_id don't cut
    each other; rows without one are left out, as they have no place in the order.
    """
    docs = docs.where("doc_id is not null")
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts, buckets = max(tasks, size // PART_BYTES), max(tasks, size // BUCKET_BYTES)
    dealt = docs.withColumn("__part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    by_part = dealt.groupBy("__part")

    def in_order(table: pa.Table) -> tuple[pa.Table, np.ndarray, Windows]:
        table = table.sort_by("doc_id").combine_chunks()
        text = table.column("text").combine_chunks()
        return table, table.column("doc_id").cast(pa.int64()).to_numpy(), Windows(text if isinstance(text, pa.Array) else pa.chunked_array(text).combine_chunks())

    def send_names(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        names, bucket = names_to_send(in_order(table)[2], buckets)
        return blobs(key[0].as_py(), bucket, [short(names)])

    def shared_names(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sent = [long(x.as_py()) for x in table.column("data")]
        names = np.concatenate(sent)
        order = np.argsort(names)
        names = names[order]
        equal = np.append(names[1:] == names[:-1], False)
        shared = np.empty(len(names), bool)
        shared[order] = equal | np.append(False, equal[:-1])
        answers = np.split(shared, np.cumsum([len(x) for x in sent])[:-1])
        return table.set_column(2, "data", pa.array([np.packbits(x).tobytes() for x in answers], pa.binary())).filter(pa.array([x.any() for x in answers]))

    def send_windows(key: tuple[pa.Scalar, ...], table: pa.Table, answer: pa.Table) -> pa.Table:
        if not len(table) or not len(answer):
            return blobs(0, np.zeros(0, np.int64), [])
        _, doc_ids, windows = in_order(table)
        names, bucket = names_to_send(windows, buckets)
        shared = np.zeros(len(names), bool)
        for row in answer.select(["bucket", "data"]).to_pylist():
            a, b = np.searchsorted(bucket, [row["bucket"], row["bucket"] + 1])
            shared[a:b] = np.unpackbits(np.frombuffer(row["data"], np.uint8), count=b - a)
        left = np.flatnonzero(np.isin(windows.names(), names[shared]))
        at = left[np.sort(np.unique(windows.whole[left], return_index=True)[1])]  # by document, so that ids compress
        whole = windows.whole[at]
        return blobs(key[0].as_py(), (whole & np.uint64(0xFFFFFF)).astype(np.int64) % buckets, [whole, doc_ids[windows.text[windows.at[at]]]])

    def earlier_windows(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x.as_py(), "<u8").reshape(2, -1) for x in table.column("data")]
        whole, doc = np.concatenate(sent, axis=1)
        doc = doc.view(np.int64)
        order = np.lexsort((doc, whole))
        fresh = np.ones(len(order), bool)
        fresh[1:] = np.diff(whole[order]) != 0
        least = np.empty_like(doc)
        least[order] = doc[order][np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
        late = np.split(least < doc, np.cumsum([len(x[0]) for x in sent])[:-1])
        answers = [x[0][m].tobytes() for x, m in zip(sent, late)]
        return table.set_column(2, "data", pa.array(answers, pa.binary())).filter(pa.array([len(x) > 0 for x in answers]))

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, answer: pa.Table) -> pa.Table:
        table, doc_ids, windows = in_order(table)
        late = np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x.as_py(), "<u8") for x in answer.column("data"))]))
        order = np.argsort(windows.whole, kind="stable")
        whole, own = windows.whole[order], doc_ids[windows.text[windows.at[order]]]
        fresh = np.ones(len(order), bool)
        fresh[1:] = whole[1:] != whole[:-1]
        again = own > own[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
        at = windows.at[order[again | np.isin(whole, late)]]
        change = np.zeros(len(windows.words) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + WINDOW, -1)
        gone = np.cumsum(change[:-1]) > 0
        before = np.concatenate([[0], np.cumsum(gone)])
        removed = np.diff(before[windows.first])
        text = table.column("text").to_pylist()
        for row in np.flatnonzero(removed).tolist():
            a, b = windows.first[row], windows.first[row + 1]
            begins = np.append(windows.starts[a:b], windows.offsets[row + 1])
            flags = gone[a:b]
            edges = np.flatnonzero(np.diff(flags, prepend=True, append=True))
            text[row] = b"".join(windows.data[begins[x] : begins[y]].tobytes() for x, y in zip(edges[::2], edges[1::2])).decode()
        index = table.column_names.index("text")
        table = table.set_column(index, "text", pa.array(text, table.schema.field("text").type)).drop_columns(["__part"])
        return table.append_column("__words", pa.array(np.diff(windows.first))).append_column("__removed", pa.array(removed))

    names = by_part.applyInArrow(send_names, BLOBS).groupBy("bucket").applyInArrow(shared_names, BLOBS)
    repeated = by_part.cogroup(names.groupBy("part")).applyInArrow(send_windows, BLOBS).groupBy("bucket").applyInArrow(earlier_windows, BLOBS)
    schema = T.StructType([*docs.schema.fields, T.StructField("__words", T.LongType()), T.StructField("__removed", T.LongType())])
    return by_part.cogroup(repeated.groupBy("part")).applyInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its number of words, how many were removed, and a digest of those kept, joined by one space."""
    found = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", F.col("__words").alias("n_words"), F.col("__removed").alias("n_removed"), F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; one left without words goes, and n_chars follows the text."""
    found = remove_repeats(docs).where("__removed = 0 or __removed < __words")
    return found.withColumn("n_chars", F.when(F.col("__removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))).select(*docs.columns)
