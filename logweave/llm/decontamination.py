"""Benchmark items that occur in documents.

A document is looked at in windows as long as each benchmark item. A window can
only be as similar as asked if it shares a shingle of five words with the item,
so windows lie where such shingles do, each for the item it shares one with.
A window gets a SimHash fingerprint of its words and meets that item on blocks of
the fingerprint: with one block more than the bits that may differ, no item within
that radius is missed. What remains is compared exactly, by shingles weighted with how often
they occur.

All of it is DataFrame operations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.corpus import fresh_name, read_documents, small_side

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
BITS = 64
#: Bits in which the fingerprints of a window and an item may differ.
RADIUS = 16


def word_hashes(text: str) -> Column:
    """The hashes of a text's words: runs of letters and digits, without case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingles(words: str) -> Column:
    """A hash for each run of five words; none for shorter texts."""
    runs = F.size(words) - SHINGLE_WORDS + 1
    at = lambda i: [F.get(words, i + k) for k in range(SHINGLE_WORDS)]
    return F.when(runs > 0, F.transform(F.sequence(F.lit(0), F.greatest(runs, F.lit(1)) - 1), lambda i: F.xxhash64(*at(i))))


def fingerprint(words: str) -> Column:
    """64 booleans: for each bit, whether most word hashes have it set."""
    vote = lambda bit: F.aggregate(words, F.lit(0), lambda n, w: n + 2 * F.getbit(w, bit).cast("int") - 1)
    return F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda bit: vote(bit) > 0)


def blocks(bits: str) -> Column:
    """``RADIUS`` + 1 hashes of the blocks that a fingerprint is cut into."""
    cuts = [BITS * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*(F.xxhash64(F.lit(a), F.slice(bits, a + 1, b - a)) for a, b in zip(cuts, cuts[1:])))


def weighted_similarity(a: str, b: str) -> Column:
    """Over all shingles of both sides, the sum of the smaller counts by that of the larger counts."""
    times = lambda side, one: F.size(F.filter(side, lambda x: x == one))
    counts = F.transform(F.array_union(a, b), lambda s: F.struct(times(a, s).alias("a"), times(b, s).alias("b")))
    total = lambda pick: F.aggregate(counts, F.lit(0), lambda n, c: n + pick(c["a"], c["b"]))
    return total(F.least) / total(F.greatest)


def find_leaks(docs: DataFrame, items: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """text_key, item_id, first_word, n_words and similarity for each text and item found in it.

    ``text_key`` is xxhash64 of the text. If an item occurs several times, the
    most similar place counts, then the first. Null texts, and texts or items
    of fewer than five words, take no part.
    """
    items = items.select("item_id", word_hashes("text").alias("item_words")).where(F.size("item_words") >= SHINGLE_WORDS)
    items = items.withColumn("n_words", F.size("item_words")).withColumn("item_shingles", shingles("item_words"))
    seeds = items.select("item_id", "n_words", F.posexplode("item_shingles").alias("item_at", "shingle")).distinct()

    read = docs.where("text is not null").select(F.xxhash64("text").alias("text_key"), word_hashes("text").alias("words"))
    places = read.select("text_key", F.posexplode(shingles("words")).alias("at", "shingle"))
    windows = (
        places.join(small_side(seeds), "shingle")
        .select("text_key", "item_id", "n_words", F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("first_word"))
        .distinct()
    )
    windows = small_side(windows)
    hit = small_side(windows.select("text_key").distinct())
    texts = (
        docs.select("text", F.xxhash64("text").alias("text_key"))
        .join(hit, "text_key", "left_semi")
        .dropDuplicates(["text_key"])
        .select("text_key", word_hashes("text").alias("words"))
    )
    cut = texts.join(windows, "text_key").select(
        "text_key", "item_id", "n_words", "first_word", F.slice("words", F.col("first_word") + 1, F.col("n_words")).alias("window")
    )
    marked = cut.withColumn("bits", fingerprint("window"))
    known = items.withColumn("item_bits", fingerprint("item_words")).select(
        "item_id", "item_shingles", "item_bits", F.explode(blocks("item_bits")).alias("block")
    )
    differing = F.aggregate(
        F.zip_with("bits", "item_bits", lambda x, y: (x != y).cast("int")), F.lit(0), lambda n, x: n + x
    )
    met = (
        marked.withColumn("block", F.explode(blocks("bits")))
        .join(small_side(known), ["item_id", "block"])
        .where(differing <= RADIUS)
        .dropDuplicates(["text_key", "first_word", "n_words", "item_id"])
        .withColumn("window_shingles", shingles("window"))
        .withColumn("similarity", weighted_similarity("window_shingles", "item_shingles"))
        .where(F.col("similarity") >= least)
    )
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("_at"), "n_words")).alias("best")
    return met.groupBy("text_key", "item_id").agg(best).select(
        "text_key", "item_id", (-F.col("best._at")).alias("first_word"), "best.n_words", "best.similarity"
    )


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item; null texts stay."""
    key = fresh_name(docs, "_key")
    leaks = small_side(find_leaks(docs, items).select(F.col("text_key").alias(key)).distinct())
    marked = docs.withColumn(key, F.when(F.col("text").isNotNull(), F.xxhash64("text")))
    return marked.join(leaks, key, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema("item_id bigint, text string").parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and its place in words."""
    docs = read_documents(spark, tables_dir)
    leaks = small_side(find_leaks(docs, read_benchmark(spark, tables_dir)))
    named = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_key"))
    return named.join(leaks, "text_key").select("doc_id", "item_id", "first_word", "n_words", "similarity")
