"""Near-duplicates by SimHash, with covering locality-sensitive hashing for the links.

A fingerprint holds the majority of each bit over the hashes of a text's word shingles. To find all pairs within r bits,
every bit position draws a random vector of r+1 bits, and each of the 2^(r+1)-1 tables keeps the positions whose vector
has an odd product with the table's own. The vectors of r differing positions never span the space, so some table keeps
none of them: each pair within the radius shares a key there. Only equal keys are compared, and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.components import components
from gustline.llm.storage import materialize

#: Fingerprints of one key that are compared in one go; larger groups are cut into tiles.
TILE = 2048
SHINGLE_STEP = 1 << 15


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority bits over the XXH64 (seed 42) of all word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()[min(shingle, len(words)) - 1 :]
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, ends)), ">u8", len(ends))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SHINGLE_STEP):
        ones += np.unpackbits(hashes[at : at + SHINGLE_STEP].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every whole text; null reads as empty."""

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            raw = texts.cast(pa.large_binary())
            yield pa.array([fingerprint(x.as_py() or b"", shingle) for x in raw], pa.int64())

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def covering_masks(radius: int, seed: int = 9) -> list[int]:
    """The bit masks of all tables for 64-bit fingerprints, as signed integers."""
    vectors = np.random.default_rng(seed).integers(0, 1 << (radius + 1), 64)
    masks = []
    for own in range(1, 1 << (radius + 1)):
        odd = [bin(int(v) & own).count("1") & 1 for v in vectors]
        masks.append(int.from_bytes(np.packbits(odd).tobytes(), "big", signed=True))
    return masks


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits of signed 64-bit fingerprints; counted unsigned, as numpy counts the absolute value of signed ones."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between nodes of `prints` (node, fingerprint; fingerprints distinct) that join all pairs within `radius`.

    Not every pair is a row: each comparison returns a spanning forest of what it found, at most a row per node.
    """
    masks = covering_masks(radius)
    keyed = prints.select("node", "fingerprint", F.posexplode(F.array([F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("table", "key"))
    sizes = keyed.groupBy("table", "key").count().where("count > 1").withColumn("tiles", F.ceil(F.col("count") / TILE).cast("int")).drop("count")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    tiled = keyed.join(sizes, ["table", "key"]).select("*", own.alias("own")).select("*", other.alias("other"))
    tiled = tiled.select("table", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "fingerprint")
    group = ["table", "key", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(4)], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            if held and (keys[0] != np.array([held[-1].column(i)[-1].as_py() for i in range(4)])).any():
                yield linked(held)
                held = []
            if len(cuts):
                yield linked([*held, batch.slice(0, int(cuts[-1]))])
                held = [batch.slice(int(cuts[-1]))]
            else:
                held.append(batch)
        if held:
            yield linked(held)

    def linked(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts)
        keys = np.stack([rows.column(i).to_numpy() for i in range(4)], 1)
        node, bits = rows.column("node").to_numpy(), rows.column("fingerprint").to_numpy()
        bounds = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1, [len(keys)]])
        sizes = np.diff(bounds)
        pairs = bounds[:-1][sizes == 2]
        close = pairs[distance(bits[pairs], bits[pairs + 1]) <= radius]
        found = [np.stack([node[close], node[close + 1]], 1)]
        found += [forest(node[a:b], bits[a:b], radius) for a, b in zip(bounds[:-1][sizes > 2], bounds[1:][sizes > 2])]
        return pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(found).T)), ["a", "b"])

    return tiled.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "a bigint, b bigint").distinct()


def forest(node: np.ndarray, bits: np.ndarray, radius: int) -> np.ndarray:
    """Links that join all nodes connected through pairs within `radius`: breadth-first, each node reached once."""
    waiting, links = np.arange(len(node)), []
    while len(waiting):
        front, waiting = waiting[:1], waiting[1:]
        while len(front) and len(waiting):
            at, front = front[0], front[1:]
            near = distance(bits[waiting], bits[at]) <= radius
            if near.any():
                links.append(np.stack([np.full(near.sum(), node[at]), node[waiting[near]]], 1))
                front, waiting = np.concatenate([front, waiting[near]]), waiting[~near]
    return np.concatenate(links) if links else np.zeros((0, 2), np.int64)


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row: the smallest doc_id that links of at most `radius` bits reach.

    Documents of one fingerprint count as one node, so groups of exact copies cost one row. Rows without a doc_id are
    left out, as nothing could name them.
    """
    prints = materialize(fingerprints(docs.where("doc_id is not null"), shingle))
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    found = components(near_links(nodes, radius))
    groups = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document; the fingerprint in hexadecimal."""
    found = near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each near-duplicate group keep the document with the smallest id, once."""
    heads = near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(heads, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
