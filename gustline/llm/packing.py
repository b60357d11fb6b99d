"""Best-fit packing of tokenised documents into sequences, by bin completion.

Pieces of equal length are interchangeable, so a plan needs only how many there are of each length: a histogram no
longer than a sequence, whatever the corpus. The plan is a list of fillings, each used some number of times. Best-fit
decreasing gives the first plan; where it is above the lower bound, branch and bound completes bins around the longest
piece left. The pieces then take their places by their rank among those of their length.
"""

from __future__ import annotations

import logging
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.storage import materialize, number_within
from gustline.llm.tokens import default_tokenizer, worker_encoder

log = logging.getLogger(__name__)

#: How often a filling is used, and its pieces as (length, number).
Filling = tuple[int, list[tuple[int, int]]]


def lower_bound(counts: np.ndarray, capacity: int) -> int:
    """Sequences that no plan can do without: large pieces can't share, and small ones need what room those leave."""
    sizes = np.arange(len(counts))
    number, total = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(counts * sizes)])
    small = np.arange(capacity // 2 + 1)
    alone = number[-1] - number[capacity - small + 1]
    half = capacity // 2 + 1
    shared = number[capacity - small + 1] - number[half]
    room = shared * capacity - (total[capacity - small + 1] - total[half])
    return int((alone + shared + np.maximum(0, -(-(total[half] - total[small] - room) // capacity))).max())


def best_fit(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Best-fit decreasing over the histogram: each length goes to the fullest bins that still take it."""
    open_bins: dict[int, list[Filling]] = {capacity: []}
    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        for room in sorted(r for r in open_bins if r >= size):
            each, groups = room // size, open_bins.pop(room) if room < capacity else []
            while groups and left:
                bins, items = groups.pop()
                used = min(bins, left // each)
                if used < bins:
                    groups.append((bins - used, items))
                if used:
                    open_bins.setdefault(room - each * size, []).append((used, [*items, (size, each)]))
                    left -= used * each
                elif left:
                    bins, items = groups.pop()
                    if bins > 1:
                        groups.append((bins - 1, items))
                    open_bins.setdefault(room - left * size, []).append((1, [*items, (size, left)]))
                    left = 0
            if groups:
                open_bins.setdefault(room, []).extend(groups)
            if not left:
                break
        each = capacity // size
        for bins, number in ((left // each, each), (1, left % each)):
            if bins and number:
                open_bins.setdefault(capacity - number * size, []).append((bins, [(size, number)]))
    return [x for groups in open_bins.values() for x in groups]


def fillings(left: np.ndarray, room: int, waste: int) -> Iterator[list[int]]:
    """All undominated ways to fill `room` with pieces of `left` that leave at most `waste`, least waste first.

    A piece that fits exactly dominates all others, and a filling that still has room for a piece is dominated by the one
    with that piece added. Sums that the shorter pieces can reach are kept as bits, so the walk from long to short pieces
    never meets a dead end.
    """
    if room == 0 or left[room]:
        yield [room] * (room > 0)
        return
    sizes, within = np.flatnonzero(left[: room + 1]).tolist(), (1 << (room + 1)) - 1
    reach = [1]
    for size in sizes:
        sums, more, step = reach[-1], min(int(left[size]), room // size), 1
        while more:
            step = min(step, more)
            sums |= sums << (step * size) & within
            more, step = more - step, 2 * step
        reach.append(sums)
    for total in range(room, max(room - waste, 0) - 1, -1):
        stack = [(total, len(sizes), [])] if reach[-1] >> total & 1 else []
        while stack:
            rest, k, items = stack.pop()
            while k and rest and reach[k - 1] >> rest & 1 and sizes[k - 1] > rest:
                k -= 1
            if rest == 0:
                if not any(left[s] > items.count(s) for s in sizes[: bisect_right(sizes, room - total)]):
                    yield items
                continue
            size = sizes[k - 1]
            for number in range(min(int(left[size]), rest // size) + 1):
                if reach[k - 1] >> (rest - number * size) & 1:
                    stack.append((rest - number * size, k - 1, items + [size] * number))


def in_portions(left: np.ndarray, room: int, waste: int) -> Iterator[list[int]]:
    """The same fillings, found anew for each larger portion, so that a search waiting at many bins holds few of them.

    `left` must be as it was whenever the next filling is asked for.
    """
    done, portion = 0, 1
    while found := list(islice(fillings(left, room, waste), done, done + portion)):
        yield from found
        done, portion = done + len(found), 8 * portion


def plan_sequences(counts: np.ndarray, capacity: int, nodes: int = 20_000) -> list[Filling]:
    """The fewest sequences found for `counts[length]` pieces of each length; `nodes` bounds the fillings tried.

    Depth-first: complete a bin around the longest piece left, use that filling as often as the counts allow, and turn
    back where the waste so far rules out a plan shorter than the best one known. One histogram serves the whole search:
    each step is taken back before the next is tried.
    """
    left = np.asarray(counts, np.int64).copy()
    best, total = best_fit(left, capacity), int((left * np.arange(len(left))).sum())
    fewest, least = sum(n for n, _ in best), lower_bound(left, capacity)
    wasted, path, open_bins = 0, [], []

    def complete_longest() -> None:
        longest, allowed = int(np.flatnonzero(left)[-1]), (fewest - 1) * capacity - total - wasted
        if allowed >= 0:
            left[longest] -= 1
            open_bins.append((longest, in_portions(left, capacity - longest, allowed)))

    def take(step: Filling, sign: int) -> int:
        times, items = step
        for size, number in items:
            left[size] -= sign * times * number
        return sign * times * (capacity - sum(size * number for size, number in items))

    if fewest > least:
        complete_longest()
    while open_bins and nodes and fewest > least:
        nodes -= 1
        longest, ways = open_bins[-1]
        if len(path) == len(open_bins):
            wasted += take(path.pop(), -1)
            left[longest] -= 1
        items = next(ways, None)
        left[longest] += 1
        if items is None:
            open_bins.pop()
            continue
        numbers, waste = Counter([longest, *items]), capacity - longest - sum(items)
        times = min(int(left[size]) // number for size, number in numbers.items())
        if waste:
            times = min(times, ((fewest - 1) * capacity - total - wasted) // waste)
        if times <= 0:
            left[longest] -= 1
            continue
        path.append((times, list(numbers.items())))
        wasted += take(path[-1], 1)
        if left.any():
            complete_longest()
        else:
            fewest, best = sum(n for n, _ in path), list(path)
    log.info("%d sequences; no plan has fewer than %d", fewest, least)
    return best


def places(plan: list[Filling]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset): from that rank on, each next piece takes the next sequence."""
    rows, used, sequence = [], {}, 0
    for times, items in plan:
        offset = 0
        for size, number in items:
            for _ in range(number):
                rows.append((size, used.get(size, 0), sequence, offset))
                used[size] = used.get(size, 0) + times
                offset += size
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to stored pieces, which have `doc_id`, `piece` and `length` (1 to `capacity`)."""
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row[0]] = row[1]
    shared = pieces.sparkSession.sparkContext.broadcast(places(plan_sequences(counts, capacity)))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        rows = shared.value
        sizes, ranks = length.to_numpy(), rank.to_numpy()
        at = np.searchsorted((rows[:, 0] << 44) + rows[:, 1], (sizes << 44) + ranks, "right") - 1
        return pa.StructArray.from_arrays([pa.array(rows[at, 2] + ranks - rows[at, 1]), pa.array(rows[at, 3])], ["sequence_id", "offset"])

    ranked = number_within(pieces, ["length"], ["doc_id", "piece"], "__rank")
    return ranked.withColumn("__place", place("length", "__rank")).select(*pieces.columns, "__place.sequence_id", "__place.offset")


def tokenize_pieces(docs: DataFrame, capacity: int = 4096, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document, cut where it is longer than `capacity`.

    One row per piece: doc_id, piece, start, length and `ids` as little-endian unsigned 32-bit integers. Each document
    ends in `end_id`; a null or empty text is that id alone.
    """
    path = tokenizer or default_tokenizer()
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(path)
        for batch in batches:
            for low, high, ids, first in encoder.encode(batch.column(1), end_id):
                lengths = np.diff(first)
                cuts = -(-lengths // capacity)
                piece = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                start = piece * capacity
                size = np.minimum(np.repeat(lengths, cuts) - start, capacity)
                bounds = np.concatenate([[0], np.cumsum(size * 4)]).astype(np.int32)
                blob = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))])
                doc = batch.column(0).slice(low, high - low).take(pa.array(np.repeat(np.arange(high - low), cuts)))
                yield pa.RecordBatch.from_arrays([doc, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size), blob], schema=schema)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies among sequences of 4096 tokens, with a checksum of its ids."""
    pieces = tokenize_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return pack(materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")), 4096)


def pack_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens: one row per piece with its ids and place."""
    return pack(materialize(tokenize_pieces(docs)), 4096)
