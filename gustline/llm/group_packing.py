"""Packing of tokenised documents into sequences by first-fit decreasing, in random groups of documents.

Each group is packed on its own, so nothing is shared between tasks. Within a group the longest pieces go first, each into
the first sequence that still takes it. A tournament tree finds that sequence: every match is won by the sequence with
more room, so the way from the root down always knows on which side one is left. What few sequences stay loose are joined
and cut anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.tokens import default_tokenizer, worker_encoder

SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece; all but one of the bins in use are more than half full, which bounds their number."""
    leaves = 1 << int(2 * sizes.sum() // capacity + 1).bit_length()
    room, bins = [capacity] * (2 * leaves), np.zeros(len(sizes), np.int64)
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[piece]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[piece] = node - leaves
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def powers_of_two(total: int) -> list[int]:
    """Different powers of two that add up to `total`, largest first."""
    return [1 << k for k in reversed(range(total.bit_length())) if total >> k & 1]


def pack_group(sizes: np.ndarray, capacity: int, slack: int) -> np.ndarray:
    """Rows (piece, start, length, sequence, offset) that place every token of pieces of 1 to `capacity` tokens.

    Sequences that lack more than `slack` tokens are joined end to end and cut every `capacity` tokens; what is left at the
    end is cut at powers of two, as sequences of such lengths need no padding.
    """
    bins = first_fit_decreasing(sizes, capacity)
    used = np.bincount(bins, sizes).astype(np.int64)
    tight = used >= capacity - slack
    order = np.lexsort([-sizes, bins, ~tight[bins]])
    ends = np.cumsum(sizes[order])
    full, loose = used[tight], int(used[~tight].sum())
    lengths = np.concatenate([full, np.full(loose // capacity, capacity), powers_of_two(loose % capacity)]).astype(np.int64)
    first = np.cumsum(lengths) - lengths
    at = np.unique(np.concatenate([ends - sizes[order], first]))
    piece, sequence = np.searchsorted(ends, at, "right"), np.searchsorted(first, at, "right") - 1
    return np.stack([order[piece], at - (ends - sizes[order])[piece], np.diff(at, append=ends[-1]), sequence, at - first[sequence]], 1)


def pack_documents(docs: DataFrame, capacity: int = 4096, end_id: int = 2, tokenizer: str | None = None, group_bytes: int = 1 << 24, slack: int = 16) -> DataFrame:
    """Sequences of at most `capacity` tokens from `docs` (doc_id, text), one row per piece of a document.

    Returns doc_id, start (the document's tokens before the piece), length, ids (little-endian unsigned 32-bit), doc_tokens
    (of the whole document, with `end_id`), sequence_id and offset. A sequence lacks at most `slack` tokens or is a power of
    two long. A null or empty text is `end_id` alone; repeated rows are packed each.

    Groups are drawn by a hash and hold about `group_bytes` of text. Of a long document only the end waits for its group:
    its whole sequences leave at once, so a task holds no more than a group's worth of short pieces.
    """
    path = tokenizer or default_tokenizer()
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    groups = int((docs.agg(F.sum(size)).first()[0] or 0) // group_bytes + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(path)
        group, waiting, sequences = -1, [], 0
        for batch in batches:
            own = batch.column(0).to_numpy()
            for low, high, ids, first in encoder.encode(batch.column(2), end_id):
                raw, whole = ids.astype("<u4").tobytes(), []
                for row, doc in enumerate(batch.column(1).slice(low, high - low).to_pylist()):
                    if own[low + row] != group:
                        yield placed(group, waiting, sequences)
                        group, waiting, sequences = own[low + row], [], 0
                    begin, tokens = int(first[row]), int(first[row + 1] - first[row])
                    for start in range(0, tokens, capacity):
                        length = min(capacity, tokens - start)
                        part = (doc, start, length, raw[4 * (begin + start) : 4 * (begin + start + length)], tokens)
                        if length < capacity:
                            waiting.append(part)
                        else:
                            whole.append((*part, (int(group) << 32) + sequences, 0))
                            sequences += 1
                yield rows(whole)
        yield placed(group, waiting, sequences)

    def placed(group: int, waiting: list[tuple], sequences: int) -> pa.RecordBatch:
        found = []
        if waiting:
            for piece, start, length, sequence, offset in pack_group(np.array([p[2] for p in waiting]), capacity, slack).tolist():
                doc, before, _, ids, tokens = waiting[piece]
                found.append((doc, before + start, length, ids[4 * start : 4 * (start + length)], tokens, (int(group) << 32) + sequences + sequence, offset))
        return rows(found)

    def rows(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = list(zip(*found)) or [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in SCHEMA.split(", ")])

    drawn = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(groups)).alias("group")
    dealt = docs.select(drawn, F.col("doc_id").cast("bigint"), "text").repartition("group").sortWithinPartitions("group", "doc_id", "text")
    return dealt.mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies among sequences of 4096 tokens, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
