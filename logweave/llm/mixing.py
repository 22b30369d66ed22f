"""Mixing sources to target weights, dealt evenly to output shards.

Each source gets a target share of all words by weight, at most three times
its own size. Its documents are put in a random order (a hash of the row) and
read in passes: a source whose target is 2.4 times its size is read twice
whole and then for its first 40%. That reading is cut into blocks of equal
size, and a splitting tree deals the blocks of all sources to the shards: at
each node the number of a source's blocks that go left is drawn from the
multivariate hypergeometric distribution, so every shard gets its exact count
of blocks and, on average, every source's exact share. Each shard is then
shuffled on its own.

The documents themselves are read twice and joined only with one small row per
source. Sums run over (source, hash bucket) groups, of which a source has at
most 65,536, so a source that holds most of the corpus is spread out.
All of it is DataFrame operations.
"""

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.corpus import fresh_name, read_documents, small_side
from logweave.session import stable

#: Sources, ordered by name with null last, weigh 1, 2, 3, 1, 2, 3 and so on.
WEIGHTS = (1, 2, 3)
MOST_PASSES = 3
SHARDS = 24
BLOCKS_PER_SHARD = 64
SEED = 20
BUCKETS = 1 << 16
#: Columns that give the order of a mixed corpus.
ORDER = ("shard", "place")
WORD = r"[^\x20\x09-\x0D]+"


def n_words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def bucket(seed: int) -> Column:
    """The row's place in the random order of its source."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(BUCKETS))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most_passes: float = MOST_PASSES) -> DataFrame:
    """Add source_no and target to rows (source, source_size), one per source.

    All sizes are shared by weight. Sources whose share exceeds ``most_passes``
    times their size stop there, and what they leave is shared again. They are
    the first sources by size per weight, which one ordered pass finds.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    before = Window.orderBy("_full", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    shared = (
        sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("_w", weight.cast("double"))
        .withColumn("_cap", F.col("source_size") * float(most_passes))
        .withColumn("_full", F.col("_cap") / F.col("_w"))
        .withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_open", F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(before), F.lit(0.0)))
        .withColumn("_capped", F.col("_left") >= F.col("_full") * F.col("_open"))
    )
    left = F.sum("source_size").over(everything) - F.sum(F.when(F.col("_capped"), F.col("_cap")).otherwise(0.0)).over(everything)
    weights_left = F.sum(F.when(F.col("_capped"), 0.0).otherwise(F.col("_w"))).over(everything)
    share = F.when(F.col("_capped"), F.col("_cap")).otherwise(F.least("_cap", left / F.nullif(weights_left, F.lit(0.0)) * F.col("_w")))
    return shared.withColumn("target", share).select("source", "source_no", "source_size", "target")


def split_blocks(quotas: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """Deal each source's blocks to shards: rows (source_no, blocks) to rows (shard, source_no, blocks).

    A node of the tree covers shards lo to hi and holds its blocks per source.
    Going through its blocks, each goes left with the chance that is left
    there; the counts per source are a multivariate hypergeometric draw.
    """

    def draw(node_pool: Column, node_room: Column, quota: Column) -> Column:
        """How many of one source's blocks go left, with the pool and room that remain."""
        blocks = F.slice(F.sequence(F.lit(1), F.greatest(quota["blocks"], F.lit(1)).cast("int")), 1, quota["blocks"].cast("int"))
        chance = lambda i: F.pmod(F.xxhash64(F.lit(seed), "lo", "hi", quota["source_no"], i), F.lit(1 << 40)) / float(1 << 40)

        def one(state: Column, i: Column) -> Column:
            goes = F.when(chance(i) * state["pool"] < state["room"], 1).otherwise(0).cast("long")
            return F.struct(
                (state["pool"] - 1).alias("pool"), (state["room"] - goes).alias("room"), (state["drawn"] + goes).alias("drawn")
            )

        return F.aggregate(
            blocks, F.struct(node_pool.alias("pool"), node_room.alias("room"), F.lit(0).cast("long").alias("drawn")), one
        )

    def next_source(state: Column, quota: Column) -> Column:
        drawn = draw(state["now"]["pool"], state["now"]["room"], quota)
        return F.struct(drawn.alias("now"), F.concat(state["left"], F.array(drawn["drawn"])).alias("left"))

    nodes = quotas.groupBy().agg(
        F.lit(0).alias("lo"),
        F.lit(shards).alias("hi"),
        F.array_sort(F.collect_list(F.struct("source_no", F.col("blocks").cast("long").alias("blocks")))).alias("quotas"),
    )
    for _ in range(ceil(log2(max(shards, 2)))):
        middle = F.floor((F.col("lo") + F.col("hi")) / 2).cast("int")
        pool = F.aggregate("quotas", F.lit(0).cast("long"), lambda s, q: s + q["blocks"])
        nodes = nodes.withColumn("middle", middle).withColumn("pool", pool)
        room = F.floor(F.col("pool") * (F.col("middle") - F.col("lo")) / (F.col("hi") - F.col("lo"))).cast("long")
        begin = F.struct(
            F.struct(F.col("pool").alias("pool"), room.alias("room"), F.lit(0).cast("long").alias("drawn")).alias("now"),
            F.array().cast("array<bigint>").alias("left"),
        )
        nodes = nodes.withColumn("left", F.aggregate("quotas", begin, next_source)["left"])
        side = lambda lo, hi, count: F.struct(
            F.col(lo).alias("lo"),
            F.col(hi).alias("hi"),
            F.zip_with("quotas", "left", lambda q, n: F.struct(q["source_no"].alias("source_no"), count(q["blocks"], n).alias("blocks"))).alias("quotas"),
        )
        children = F.when(F.col("hi") - F.col("lo") == 1, F.array(F.struct("lo", "hi", "quotas"))).otherwise(
            F.array(side("lo", "middle", lambda all_, n: n), side("middle", "hi", lambda all_, n: all_ - n))
        )
        nodes = nodes.select(F.inline(children))
    return nodes.select(F.col("lo").alias("shard"), F.inline("quotas")).where("blocks > 0")


def plan_sources(docs: DataFrame, shards: int, blocks_per_shard: int, weights: tuple, most_passes: float, seed: int) -> DataFrame:
    """One row per source: its sizes, how far it is read, and the shard of each of its blocks.

    A row of the source in bucket b is read ``passes`` times, and once more if
    b is at most ``last_bucket``. ``blocks`` lists, in order, where blocks
    start (pass * 65,536 + bucket) and the shard that each one goes to.
    """
    counted = stable(
        docs.select("source", bucket(seed).alias("bucket"), n_words().alias("size"))
        .groupBy("source", "bucket")
        .agg(F.sum("size").alias("size"))
    )
    sizes = counted.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stable(
        source_targets(sizes, weights, most_passes)
        .withColumn("passes", F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0)).cast("int"))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumnRenamed("source", "_source")
    )
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    middles = (
        counted.join(F.broadcast(sources) if sources.count() <= 100_000 else sources, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("middle", F.coalesce(F.sum("size").over(earlier), F.lit(0)) + F.col("size") / 2)
        .withColumn("copies", F.col("passes") + F.when(F.col("middle") < F.col("rest"), 1).otherwise(0))
    )
    ends = middles.groupBy("source_no").agg(
        F.max(F.when(F.col("middle") < F.col("rest"), F.col("bucket"))).alias("last_bucket"),
        F.sum(F.col("size") * F.col("copies")).alias("taken"),
    )
    block_words = F.sum("taken").over(Window.partitionBy()) / (shards * blocks_per_shard)
    ends = stable(ends.withColumn("wanted", F.greatest(F.lit(1), F.round(F.col("taken") / F.nullif(block_words, F.lit(0.0))))))
    starts = (
        middles.where("copies > 0")
        .join(ends.select("source_no", "taken", "wanted"), "source_no")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .withColumn("at", F.col("pass") * F.col("source_size") + F.col("middle"))
        .withColumn("piece", F.coalesce(F.floor(F.col("at") * F.col("wanted") / F.nullif(F.col("taken"), F.lit(0))), F.lit(0)))
        .groupBy("source_no", "piece")
        .agg(F.min(F.col("pass") * BUCKETS + F.col("bucket")).alias("start"))
        .withColumn("block", F.row_number().over(Window.partitionBy("source_no").orderBy("piece")))
    )
    starts = stable(starts)
    dealt = split_blocks(starts.groupBy("source_no").agg(F.count(F.lit(1)).alias("blocks")), shards, seed)
    up_to = Window.partitionBy("source_no").orderBy("shard")
    owners = (
        dealt.withColumn("last", F.sum("blocks").over(up_to))
        .select("source_no", "shard", F.explode(F.sequence(F.col("last") - F.col("blocks") + 1, F.col("last"))).alias("block"))
    )
    blocks = (
        starts.join(owners, ["source_no", "block"])
        .groupBy("source_no")
        .agg(F.array_sort(F.collect_list(F.struct("start", "shard"))).alias("blocks"))
    )
    return (
        sources.join(ends.select("source_no", "last_bucket"), "source_no")
        .join(blocks, "source_no", "left")
        .select("_source", "source_size", "target", "passes", F.coalesce("last_bucket", F.lit(-1)).alias("last_bucket"), "blocks")
    )


def with_mix(
    docs: DataFrame,
    name: str,
    shards: int = SHARDS,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    weights: tuple = WEIGHTS,
    most_passes: float = MOST_PASSES,
    seed: int = SEED,
) -> DataFrame:
    """Add a struct column ``name``: size, source_size, target and shards, one entry per copy taken.

    A null text has size 0. Documents without a source form a source of their
    own. Sources without words have target 0 and are not taken. Rows equal in
    id and text are taken alike. The same rows give the same mix whatever
    their order. An empty table stays empty.
    """
    plan = small_side(plan_sources(docs, shards, blocks_per_shard, weights, most_passes, seed))
    found = fresh_name(docs, "_plan")
    plan = plan.select(F.struct("*").alias(found))
    here = bucket(seed)
    copies = F.col(f"{found}.passes") + F.when(here <= F.col(f"{found}.last_bucket"), 1).otherwise(0)
    shard_of = lambda i: F.element_at(F.filter(f"{found}.blocks", lambda b: b["start"] <= i * BUCKETS + here), -1)["shard"]
    passes = F.slice(F.sequence(F.lit(0), F.lit(ceil(most_passes))), F.lit(1), copies)
    return docs.join(plan, F.col("source").eqNullSafe(F.col(f"{found}._source")), "left").select(
        *(F.col(f"`{c}`") for c in docs.columns),
        F.struct(
            n_words().alias("size"),
            F.col(f"{found}.source_size").alias("source_size"),
            F.col(f"{found}.target").alias("target"),
            F.transform(passes, shard_of).alias("shards"),
        ).alias(name),
    )


def mixed_corpus(docs: DataFrame, seed: int = SEED, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as taken, with its shard and its place in it.

    The columns are called ``ORDER`` (with underscores added if ``docs`` has them).
    Sorted by both, the rows lie shard by shard, shuffled within shards. They
    are not sorted here, as whoever writes them has to do that anyway.
    """
    name, shard, place = (fresh_name(docs, n) for n in ("_mix", *ORDER))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    copies = with_mix(docs, name, seed=seed, **options).select(*columns, F.posexplode(F.col(name)["shards"]).alias(place, shard))
    return copies.select(*columns, shard, F.xxhash64(F.lit(seed + 1), F.col(place), "doc_id", "text").alias(place))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, next to its source's size and target."""
    mixed = with_mix(read_documents(spark, tables_dir), "mix")
    return mixed.select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (F.col("mix.size") * F.size("mix.shards")).alias("taken"),
        "mix.shards",
    )
