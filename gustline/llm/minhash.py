"""Document fingerprints by one-permutation MinHash, in Spark's own functions.

Every shingle of five words is hashed once. The top bits of a hash choose one of 128 bins, and a bin keeps its smallest
hash. An empty bin borrows from the first occupied bin in a random order of its own, which keeps estimates unbiased.
Eight low-order bits of each bin are stored; two fingerprints then agree in a bin by chance once in 256, which the
likeness corrects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BINS = 128
BIN_BITS = 7
SHINGLE = 5
LOW_BITS = 8


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sketch(text: Column) -> Column:
    """The low-order bits of each bin, as array<int>.

    A text of fewer than five words is one shingle; null and empty texts are the empty shingle, like only one another.
    """
    spaces = " \t\n\u000b\f\r"
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(spaces)), r"[\x20\x09-\x0D]+")

    def bin_of(h: Column) -> Column:
        return F.shiftrightunsigned(h, 64 - BIN_BITS).cast("int")

    def shingles(w: Column) -> Column:
        last = F.greatest(F.size(w) - SHINGLE, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)]))

    def least(h: Column) -> Column:
        return F.filter(h, lambda x, i: (i == 0) | (bin_of(F.get(h, i - 1)) != bin_of(x)))

    def dense(found: Column) -> Column:
        def borrowed(b: Column) -> Column:
            return F.array_min(F.transform(found, lambda x: F.struct(F.xxhash64(b, bin_of(x)).alias("turn"), x.alias("x")))).getField("x")

        held = F.map_from_arrays(F.transform(found, bin_of), found)
        bits = F.lit((1 << LOW_BITS) - 1).cast("bigint")
        return let(held, lambda m: F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.coalesce(F.try_element_at(m, b), borrowed(b)).bitwiseAND(bits).cast("int")))

    return let(words, lambda w: let(F.sort_array(shingles(w)), lambda h: let(least(h), dense)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two sketches' texts have in common, 0 to 1."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / BINS
    chance = 2.0**-LOW_BITS
    return F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))


def to_hex(bins: Column) -> Column:
    return F.lower(F.array_join(F.transform(bins, lambda x: F.lpad(F.hex(x), 2, "0")), ""))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add `next`, a struct of `columns` of the row with the next doc_id; the last row's is the first row.

    Ids are cut into ranges of about equal row counts, however they are spread, and ordered apart. The first rows of a
    range also visit the range before it, so no task orders all rows.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 20 * ranges))).first()[0] or []
    cuts = F.array(*[F.lit(b).cast("bigint") for b in sorted(set(bounds))]).cast("array<bigint>")
    place = F.size(F.filter(cuts, lambda b: b < F.col("doc_id"))).cast("bigint")
    heads = docs.groupBy(place.alias("range")).agg(F.min("doc_id").alias("doc_id")).collect()
    order = sorted((r["range"], r["doc_id"]) for r in heads)
    visits = [(head, order[k - 1][0], k == 0) for k, (_, head) in enumerate(order)]
    guests = docs.sparkSession.createDataFrame(visits, "doc_id bigint, __to bigint, __wraps boolean")
    own = F.struct(place.alias("range"), F.lit(0).alias("late"))
    guest = F.struct(F.col("__to").alias("range"), F.when(F.col("__wraps"), 2).otherwise(1).alias("late"))
    both = docs.join(F.broadcast(guests), "doc_id", "left").withColumn("__at", F.explode(F.when(F.col("__to").isNull(), F.array(own)).otherwise(F.array(own, guest))))
    after = Window.partitionBy("__at.range").orderBy("__at.late", "doc_id")
    return both.withColumn("next", F.lead(F.struct(*columns)).over(after)).where("__at.late = 0").drop("__to", "__wraps", "__at")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited text, with their likeness and that of the next document.

    The edited text has its last half replaced by as many characters from the start of the next document, or all of it.
    Null reads as empty; rows without a doc_id are left out, as they have no place in the order.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(docs.withColumn("bins", sketch(F.col("text"))), ["text", "bins"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = paired.select("doc_id", n.cast("bigint").alias("n_chars"), "bins", F.col("next.bins").alias("next_bins"), F.concat(F.substring("text", F.lit(1), n - half), F.substring("next.text", F.lit(1), half)).alias("edited"))
    both = edited.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "bins", "next_bins", sketch(F.col("edited")).alias("edited_bins"))
    return both.select(
        "doc_id", "n_chars", "edited_sha256", to_hex(F.col("bins")).alias("fingerprint"), to_hex(F.col("edited_bins")).alias("edited_fingerprint"),
        likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"), likeness(F.col("bins"), F.col("next_bins")).alias("near_next"),
    )
