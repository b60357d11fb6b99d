"""Approximate nearest neighbours by an inverted multi-index.

Two codebooks quantise the first and the second half of a vector apart, so k centroids each give k*k fine cells. A query
visits the cells in order of the summed distance of their two centroids, taken from a heap, until they hold enough
entries, and ranks those by exact distance. Equal vectors are one entry with their smallest ids.

How many entries are enough depends on the vectors: a small part of them if they cluster, far more if they are spread
evenly. It is measured on a few queries, whose true neighbours are found by comparing them with all entries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.storage import materialize
from gustline.llm.words import scramble

#: Entries of a cell that stay together, and about how many a task holds at a time.
SLICE, HELD = 4096, 32768
#: Parts into which cells are dealt, if that many entries need no more. Each part answers each query that visits it.
PARTS = 64
#: Queries on which the number of entries to look at is measured.
TRIALS = 100


@dataclass
class Codebooks:
    """Centroids of both halves; vectors of another length than `size` take no part."""

    size: int
    halves: list[np.ndarray]

    def distances(self, x: np.ndarray) -> list[np.ndarray]:
        """Squared distance of each vector's halves to all centroids."""
        cut = self.size // 2
        return [(h**2).sum(1)[:, None] - 2 * h @ c.T + (c**2).sum(1) for h, c in zip((x[:, :cut], x[:, cut:]), self.halves)]

    def cells(self, x: np.ndarray) -> np.ndarray:
        cut = self.size // 2
        first, second = (nearest_centre(h, c) for h, c in zip((x[:, :cut], x[:, cut:]), self.halves))
        return first * len(self.halves[1]) + second


def nearest_centre(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    own = (centres**2).sum(1)
    return np.concatenate([np.zeros(0, np.int64), *((own - 2 * x[a : a + 2048] @ centres.T).argmin(1) for a in range(0, len(x), 2048))])


def k_means(x: np.ndarray, k: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    x = np.unique(x, axis=0)
    centres = x[np.random.default_rng(seed).permutation(len(x))[:k]]
    for _ in range(rounds):
        near = nearest_centre(x, centres)
        count = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


def matrix(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors in double precision, and their rows: right length, all finite, not all zero."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.flatnonzero((lengths == size) & ~np.asarray(vectors.is_null()))
    flat = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    good = np.isfinite(flat).all(1) & flat.any(1)
    return flat[good], rows[good]


def train(vectors: DataFrame, centroids: int | None = None, sample: int = 20_000) -> Codebooks | None:
    """Codebooks from at most about `sample` vectors, drawn by a hash of their ids; None without a usable vector.

    Unless given, the number of centroids a half grows with the square root of the table, up to 1024, so that cells stay small.
    """
    total = vectors.count()
    centroids = centroids or int(min(1024, max(16, 2 * total**0.5)))
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < (1 << 20) * min(1.0, sample / max(total, 1)))
    usable = drawn.where("vector is not null").groupBy(F.size("vector")).count().orderBy(F.desc("count"), F.desc("size(vector)")).first()
    if usable is None or not usable[0]:
        return None
    size = usable[0]
    x, _ = matrix(pa.array([r[0] for r in drawn.where(F.size("vector") == size).select("vector").collect()], pa.list_(pa.float64())), size)
    return Codebooks(size, [k_means(h, centroids) for h in (x[:, : size // 2], x[:, size // 2 :])]) if len(x) else None


def visit(distances: list[np.ndarray], entries: np.ndarray, enough: int) -> list[int]:
    """Occupied cells nearest first, by the sum of both centroid distances, until they hold `enough` entries.

    The heap holds the next cell of each first-half centroid reached so far. A centroid joins when the one before it has
    given its nearest cell, since its own can't be nearer.
    """
    orders = [np.argsort(d, kind="stable") for d in distances]
    first, second = (d[o].tolist() for d, o in zip(distances, orders))
    held_in, found, held = entries.reshape(len(first), -1)[orders[0]][:, orders[1]], [], 0
    heap = [(first[0] + second[0], 0, 0)]
    while heap and held < enough:
        _, i, j = heap[0]
        if j + 1 < len(second):
            heapq.heapreplace(heap, (first[i] + second[j + 1], i, j + 1))
        else:
            heapq.heappop(heap)
        if not j and i + 1 < len(first):
            heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))
        if n := held_in[i, j]:
            found.append(int(orders[0][i]) * len(second) + int(orders[1][j]))
            held += int(n)
    return found


def entries_needed(entries: DataFrame, counts: np.ndarray, books: Codebooks, queries: np.ndarray, k: int, recall: float) -> int:
    """How many entries the `queries` must look at to meet the share `recall` of their true `k` nearest.

    Each task compares all its `entries` (cell, vector) with the queries and passes on only the `k` nearest of each.
    """
    if recall >= 1 or not len(queries):
        return int(counts.sum())
    asked = entries.sparkSession.sparkContext.broadcast(queries)

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x = asked.value
        near, cell = np.full((len(x), k), np.inf), np.full((len(x), k), -1)
        for batch in batches:
            held, rows = matrix(batch.column(1), x.shape[1])
            apart = np.maximum((x**2).sum(1)[:, None] - 2 * x @ held.T + (held**2).sum(1), 0)
            apart[apart < 1e-12 * (x**2).sum(1)[:, None]] = np.inf  # the query itself
            near = np.hstack([near, apart])
            cell = np.hstack([cell, np.broadcast_to(batch.column(0).to_numpy()[rows], apart.shape)])
            best = np.argpartition(near, k - 1, axis=1)[:, :k]
            near, cell = np.take_along_axis(near, best, 1), np.take_along_axis(cell, best, 1)
        row, at = np.nonzero(np.isfinite(near))
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(near[row, at]), pa.array(cell[row, at])], ["row", "apart", "cell"])

    nearest_first = Window.partitionBy("row").orderBy("apart", "cell")
    found = entries.select("cell", "vector").mapInArrow(closest, "row bigint, apart double, cell bigint").withColumn("n", F.row_number().over(nearest_first)).where(F.col("n") <= k)
    width, occupied, needed = len(books.halves[1]), np.flatnonzero(counts), []
    distances = books.distances(queries)
    for row, cells in found.groupBy("row").agg(F.collect_list("cell")).collect():
        a, b = (d[row] for d in distances)
        cost = a[occupied // width] + b[occupied % width]
        needed += [int(counts[occupied[cost <= a[c // width] + b[c % width]]].sum()) for c in cells]
    return int(np.quantile(needed, recall, method="higher")) if needed else int(counts.sum())


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.95, least: int = 1000, centroids: int | None = None) -> DataFrame:
    """The `k` nearest rows of `vectors` (vec_id, vector) for each row of `queries`, itself excluded.

    Returns query_id, rank, vec_id and score, the Euclidean distance in double precision; ties go to the smaller vec_id.
    Null and zero vectors, those with null or non-finite components or of another length take no part. A query looks at as
    many distinct vectors as a sample of the queries needed for the share `recall` of their true neighbours, and at `least`
    so many. With a `recall` of 1 it looks at all.
    """
    spark, empty = vectors.sparkSession, "query_id bigint, rank int, vec_id bigint, score double"
    books = train(vectors, centroids)
    if books is None:
        return spark.createDataFrame([], empty)
    width, codes = len(books.halves[1]), spark.sparkContext.broadcast(books)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = matrix(batch.column(1), codes.value.size)
            if not len(x):
                continue
            own, inverse = np.unique(x, axis=0, return_inverse=True)
            ids = batch.column(0).to_numpy()[rows]
            order = np.lexsort((ids, inverse.ravel()))
            bounds = np.searchsorted(inverse.ravel()[order], np.arange(len(own) + 1))
            least = [ids[order[a : min(b, a + k + 1)]] for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(codes.value.cells(own)), pa.array(list(own + 0.0), pa.list_(pa.float64())), pa.array(least, pa.list_(pa.int64()))], ["cell", "vector", "ids"])

    def distinct(rows: DataFrame) -> DataFrame:
        found = rows.select(F.col("vec_id").cast("bigint"), F.col("vector").cast("array<double>")).where("vec_id is not null").mapInArrow(index, "cell bigint, vector array<double>, ids array<bigint>")
        return found.groupBy("cell", "vector").agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids"))

    entries = materialize(distinct(vectors))
    counts = np.zeros(len(books.halves[0]) * width, np.int64)
    for cell, n in entries.groupBy("cell").count().collect():
        counts[cell] = n
    sizes = spark.sparkContext.broadcast(counts)

    asked = materialize(distinct(queries).select(F.get("ids", F.lit(0)).alias("query"), "vector"))
    trials = np.array([r[0] for r in asked.orderBy(F.xxhash64("query"), "query").limit(TRIALS).select("vector").collect()]).reshape(-1, books.size)
    enough = max(least, entries_needed(entries, counts, books, trials, k, recall))
    parts, slices = max(PARTS, int(counts.sum()) // HELD), -(-counts // SLICE)
    sliced = spark.sparkContext.broadcast(slices.astype(np.int32))
    row_type = "part bigint, asks boolean, cells array<int>, vector array<double>, ids array<bigint>"

    def part_of(cell: np.ndarray, piece: np.ndarray) -> np.ndarray:
        return (scramble(cell.astype(np.uint64) + (piece.astype(np.uint64) << np.uint64(32))) % np.uint64(parts)).astype(np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cells are dealt into parts whole; only one that holds very many entries is cut into pieces."""
        for batch in batches:
            cell, ids = batch.column(0).to_numpy(), batch.column(2)
            least_id = ids.values.to_numpy()[ids.offsets.to_numpy()[:-1]]
            part = part_of(cell, scramble(least_id.astype(np.uint64)) % sliced.value[cell].astype(np.uint64))
            own = pa.ListArray.from_arrays(pa.array(np.arange(len(cell) + 1, dtype=np.int32)), pa.array(cell.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(np.zeros(len(cell), bool)), own, batch.column(1), ids], ["part", "asks", "cells", "vector", "ids"])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per query and part, with the cells that it visits there."""
        for batch in batches:
            x, _ = matrix(batch.column(1), codes.value.size)
            for row, (a, b) in enumerate(zip(*codes.value.distances(x))):
                cells = np.array(visit([a, b], sizes.value, enough), np.int64)
                pieces = sliced.value[cells]
                piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                cells = np.repeat(cells, pieces)
                part = part_of(cells, piece)
                order = np.argsort(part, kind="stable")
                own, at = np.unique(part[order], return_index=True)
                visited = pa.ListArray.from_arrays(pa.array(np.append(at, len(order)).astype(np.int32)), pa.array(cells[order].astype(np.int32)))
                same = pa.array(np.full(len(own), row))
                query = pa.array([[batch.column(0)[row].as_py()]] * len(own), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.ones(len(own), bool)), visited, batch.column(1).take(same), query], ["part", "asks", "cells", "vector", "ids"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest entries of every query in each part. A part's entries come first and are held; its queries stream by."""
        current, held, entry = None, [], None
        visited = np.zeros(len(sizes.value), bool)
        for batch in (b for b in batches if b.num_rows):
            part, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (asks[1:] != asks[:-1])))
            for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(part)]):
                if part[a] != current:
                    current, held, entry = part[a], [], None
                if not asks[a]:
                    held.append(batch.slice(a, b - a))
                    continue
                if not held:
                    continue
                if entry is None:
                    table = pa.Table.from_batches(held).combine_chunks()
                    entry = table.column("cells").combine_chunks().flatten().to_numpy(), matrix(table.column("vector").combine_chunks(), codes.value.size)[0], table.column("ids").to_pylist()
                cell, x, ids = entry
                asked_here, out = batch.slice(a, b - a), []
                for cells, vector, query in zip(asked_here.column(2), matrix(asked_here.column(3), codes.value.size)[0], asked_here.column(4).to_pylist()):
                    cells = cells.values.to_numpy()
                    visited[cells] = True
                    mine = np.flatnonzero(visited[cell])
                    visited[cells] = False
                    distance = np.sqrt(((x[mine] - vector) ** 2).sum(1))
                    limit = np.partition(distance, k)[k] if len(distance) > k + 1 else np.inf
                    near = sorted((distance[i], v) for i in np.flatnonzero(distance <= limit) for v in ids[mine[i]])
                    out += [(query[0], v, d) for d, v in near[: k + 1]]
                columns = zip(*out) if out else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query", "vec_id", "score"])

    # The queries are a small table, but each walks thousands of cells: spread them over all tasks.
    spread = asked.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "query")
    met = entries.select("cell", "vector", "ids").mapInArrow(deal, row_type).union(spread.mapInArrow(visits, row_type))
    found = met.repartition(parts, "part").sortWithinPartitions("part", "asks").mapInArrow(compare, "query bigint, vec_id bigint, score double")
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    found = materialize(found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n"))
    each = queries.select(F.col("vec_id").cast("bigint").alias("query_id"), F.transform(F.col("vector").cast("array<double>"), lambda v: v + 0.0).alias("vector"))
    results = each.join(asked, "vector").select("query_id", "query").join(found, "query").where("vec_id <> query_id")
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return results.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
