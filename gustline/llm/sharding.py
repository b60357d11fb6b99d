"""Sharding by balanced label propagation.

Documents that belong together (here: of equal text) are linked through their groups. They start in arbitrary shards; in
each round every document looks for the shard that holds most of its groups' members and has room for the others, and
moves there, so groups gather and fewer links are cut. A group larger than any shard is cut in any case, so its members
give way to whole groups. Documents without links then fill the shards to equal counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.storage import bucket_count, materialize, number_within

#: Groups up to this size, or a thousandth of all rows, are numbered and joined by one task.
SMALL = 1000
#: Rounds that may pass without fewer links cut before the search ends.
PATIENCE = 3


def join_groups(rows: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """`rows`, `total` of them, with the columns of `groups` (group, members, ...); rows of no such group are left out.

    Fewer than a thousand groups hold over a thousandth of all rows each. Those are sent to every task, so that no group is
    joined in one, however large it is.
    """
    large = F.col("members") > max(SMALL, total // 1000)
    few = F.broadcast(groups.where(large))
    rest = rows.join(few.select("group"), "group", "left_anti").join(groups.where(~large), "group")
    return rows.join(few, "group").union(rest)


def in_whole_groups(spark: SparkSession, total: int) -> Column:
    """Buckets that number the members of a group in a row, groups larger than a shard last."""
    count = F.lit(bucket_count(spark))
    large = F.col("members") > max(SMALL, total // 1000)
    own = F.pmod(F.xxhash64("node"), count)
    return F.struct(F.coalesce("huge", F.lit(True)), F.when(F.col("lead").isNull(), own).otherwise(F.pmod(F.xxhash64("lead"), count)), F.when(large, own + 1).otherwise(0))


def propagate(links: DataFrame, capacity: list[int]) -> DataFrame:
    """(node, lead, members, huge, shard) for the nodes of `links` (node, group), where `lead` is a group with so many members.

    Moves keep each shard within its capacity, not counting members of `huge` groups, which exceed every shard. Votes are
    counted per group and shard, never per pair. Ties follow a hash of the group, so members agree. Ends when nobody moves
    or no group is cut that could be whole, or when a few rounds have cut no fewer links. Nodes alone in their group are
    left out.
    """
    spark, shards, largest = links.sparkSession, range(len(capacity)), max(capacity)
    total = links.count()
    sizes = materialize(links.where("group is not null").groupBy("group").agg(F.count("*").alias("members")).where("members > 1"))
    links = materialize(join_groups(links.select("group", "node"), sizes, total))
    state = links.groupBy("node").agg(F.min(F.struct("group", "members")).alias("lead")).select("node", F.col("lead.group").alias("lead"), "lead.members")
    state = state.withColumn("huge", F.col("members") > largest).withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(len(capacity))).cast("int"))
    state, links, fewest, waited = materialize(state), links.drop("members"), total + 1, 0
    while True:
        held = [F.count_if(F.col("shard") == s).alias(f"v{s}") for s in shards]
        votes = materialize(links.join(state.select("node", "shard"), "node").groupBy("group").agg(F.count("*").alias("members"), *held))
        apart = F.col("members") - F.array_max(F.array(*[f"v{s}" for s in shards]))
        cut = votes.where(F.col("members") <= largest).agg(F.sum(apart)).first()[0] or 0
        fewest, waited = (cut, 0) if cut < fewest else (fewest, waited + 1)
        if not cut or waited == PATIENCE:
            return state
        filled = {r[0]: r[1:] for r in state.groupBy("shard").agg(F.count("*"), F.count_if(~F.col("huge"))).collect()}
        free = [[max(0, c - filled.get(s, (0, 0))[k]) for s, c in enumerate(capacity)] for k in (0, 1)]
        room = [F.when(F.col("huge"), free[0][s]).otherwise(free[1][s]) for s in shards]
        heard = join_groups(links, votes, total).groupBy("node").agg(*[F.sum(f"v{s}").alias(f"v{s}") for s in shards])
        heard = heard.withColumn("all", sum((F.col(f"v{s}") for s in shards), F.lit(0))).join(state, "node")
        options = []
        for s in shards:
            held, fits = F.col(f"v{s}"), F.col("all") - F.col(f"v{s}") <= room[s]
            option = F.struct(fits.alias("fits"), held.alias("votes"), (room[s] > 0).alias("roomy"), F.xxhash64("lead", F.lit(s)).alias("tie"), F.lit(s).alias("to"))
            options.append(F.when((F.col("shard") == s) | fits | ((held > 0) & (room[s] > 0)), option))
        best = heard.select(*state.columns, F.array_max(F.array(*options)).alias("best")).select(*state.columns, "best.fits", "best.to")
        movers = materialize(best.where("to <> shard"))
        turns = number_within(movers, ["to", "huge"], ["lead", "node"], "turn", in_whole_groups(spark, sum(capacity)))
        turns = materialize(turns.withColumn("room", F.get(F.array(*room), "to")))
        last = turns.where("turn = room and fits").select("to", "lead")
        moved = materialize(turns.where("turn < room").join(F.broadcast(last), ["to", "lead"], "left_anti").select("node", "to"))
        if moved.isEmpty():
            return state
        state = materialize(state.join(moved, "node", "left").withColumn("shard", F.coalesce("to", "shard")).drop("to"))


def shard_documents(docs: DataFrame, links: DataFrame, shards: int = 8) -> DataFrame:
    """Add `shard` and `slot` to stored `docs`: counts at most one apart, linked documents together where room allows.

    `docs` needs a `node` that tells its rows apart, and `links` has (node, group); a null group links nothing. Slots run
    from 0 without gaps. Columns of `docs` that are named shard or slot are replaced; its others take no part.
    """
    total = docs.count()
    target = [total // shards + (s < total % shards) for s in range(shards)]
    whole = in_whole_groups(docs.sparkSession, total)
    placed = docs.select("node").join(propagate(links, target), "node", "left")
    placed = materialize(number_within(materialize(placed.withColumn("__set", F.coalesce("shard", F.lit(-1)))), ["__set"], ["lead", "node"], "slot", whole))
    stays = F.col("shard").isNotNull() & (F.col("slot") < F.get(F.array([F.lit(t) for t in target]), "__set"))
    kept = {r[0]: r[1] for r in placed.where(stays).groupBy("shard").count().collect()}
    rest = number_within(materialize(placed.where(~F.coalesce(stays, F.lit(False))).drop("shard", "slot").withColumn("__all", F.lit(0))), ["__all"], ["lead", "node"], "__turn", whole)
    shard, slot, before = F.lit(None).cast("int"), F.lit(None).cast("bigint"), 0
    for s, t in enumerate(target):
        held = kept.get(s, 0)
        own = (F.col("__turn") >= before) & (F.col("__turn") < before + t - held)
        shard, slot = F.when(own, F.lit(s)).otherwise(shard), F.when(own, F.col("__turn") - before + held).otherwise(slot)
        before += t - held
    places = placed.where(stays).select("node", "shard", "slot").union(rest.select("node", shard.alias("shard"), slot.alias("slot")))
    return docs.drop("shard", "slot").join(places, "node")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, with copies of a text together.

    A null text has size 1 and the checksum of no bytes, and links to nothing. Repeated rows each take their own slot.
    """
    raw = F.col("text").cast("binary")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.coalesce(F.crc32(raw), F.lit(0)).alias("text_crc32"),
        F.md5(raw).alias("group"),
    )
    again = F.row_number().over(Window.partitionBy("doc_id").orderBy("group"))
    docs = materialize(docs.withColumn("node", F.struct("doc_id", again.alias("again"))))
    placed = shard_documents(docs, docs.select("node", "group"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
