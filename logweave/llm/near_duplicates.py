"""Groups of near-duplicate documents, from SetSketch registers.

A document is the set of its distinct word shingles. Its sketch holds, for each
of many hash functions, the smallest exponentially spaced value over the set,
rounded to a power of a base close to 1 and cut off at both ends (after Ertl,
SetSketch: Filling the Gap between MinHash and HyperLogLog, 2021). Sketches of
parts merge by the larger register, and similar sets share many registers.

1. Equal texts are reduced to one, so that a text with many copies counts once.
2. Texts that agree in a band of registers meet in a bucket. There, the
   likelihood of all their registers, given both set sizes, tells which pairs
   can be similar enough. These pairs form loose groups.
3. Within a loose group, the full sets are compared exactly.

Buckets and groups above a size are split into blocks that meet pairwise, so no
task has to hold one. What leaves a task is at most one link per text, never
all pairs.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.blocks import in_blocks, link_blocks, link_buckets, merge
from logweave.llm.corpus import fresh_name, map_texts, read_documents, small_side
from logweave.llm.graph import connected_groups
from logweave.session import ship_by_value, stable

SHINGLE_WORDS = 4
#: Sets with intersection / union of at least this many hundredths are linked.
PERCENT = 80

#: Two sets of similarity 0.8 agree in no band with a chance of 3 in 100,000.
BANDS = 26
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
BASE = 1.001
RATE = 20.0
HIGHEST = (1 << 16) - 1
#: Pairs go on to the exact comparison down to four standard errors below the threshold.
LEAST_ESTIMATE = PERCENT / 100 - 4 * (0.16 / REGISTERS) ** 0.5

#: Texts of a bucket, and shingles of a group, that one task compares at a time.
BUCKET_BLOCK = 4096
GROUP_BLOCK = 2_000_000

MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``width`` words; a shorter text is one run."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = len(hashed) - width + 1
    if runs < 1:
        return hashed[:1] if len(hashed) < 2 else np.array([xxhash.xxh3_64_intdigest(hashed.tobytes())], np.uint64)
    mixed = np.zeros(runs, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashed[i : i + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The set's registers, each the truncated logarithm of an exponentially distributed minimum."""
    least = np.full(REGISTERS, (1 << 32) - 1, np.uint32)
    top = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(top), 4096):
        least = np.minimum(least, (top[at : at + 4096, None] * MULTIPLIERS).min(axis=0))
    spaced = -np.log1p(-(least + 0.5) / (1 << 32)) / RATE
    return np.clip(np.floor(1 - np.log(spaced) / np.log(BASE)), 0, HIGHEST).astype("<u2")


def sketcher(width: int):
    def setup():
        def of(text: str | None) -> tuple:
            shingles = shingle_set(text, width)
            return len(shingles), sketch(shingles).tobytes() if len(shingles) else None

        return of

    setup.__module__ = __name__
    return setup


def may_be_similar(a: np.ndarray, size_a: np.ndarray, b: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether the most likely similarity of each pair of sketches reaches ``LEAST_ESTIMATE``.

    The likelihood of seeing so many registers larger, smaller and equal has a
    single peak, so its slope at the threshold tells on which side the peak lies.
    """
    larger, smaller = (a > b).sum(axis=1), (a < b).sum(axis=1)
    share, limit = size_a / (size_a + size_b), LEAST_ESTIMATE
    scale = (BASE - 1) / BASE

    def chance(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = np.maximum(x, 1e-9)
        return -np.log1p(-x * scale) / np.log(BASE), scale / np.log(BASE) / (1 - x * scale)

    up, up_slope = chance(share - (1 - share) * limit)
    down, down_slope = chance(1 - share - share * limit)
    up_slope, down_slope = -(1 - share) * up_slope, -share * down_slope
    slope = larger * up_slope / up + smaller * down_slope / down
    slope -= (a.shape[1] - larger - smaller) * (up_slope + down_slope) / (1 - up - down)
    return (slope >= 0) & (100 * np.minimum(size_a, size_b) >= PERCENT * np.maximum(size_a, size_b))


def read_sketches(table: pa.Table) -> tuple[np.ndarray, ...]:
    registers = np.frombuffer(b"".join(table["registers"].to_pylist()), "<u2").reshape(len(table), REGISTERS)
    return registers, table["n_shingles"].to_numpy()


def compare_sets(width: int):
    """Compare the full sets of some texts; see ``similar_sets``."""
    return lambda texts: similar_sets([shingle_set(text, width) for text in texts])


def similar_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the first one that it is connected with by links of sufficient similarity.

    All intersections of a set come from one count over the lists of the sets
    that hold each of its shingles.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    everything = np.concatenate(sets)
    order = np.argsort(everything, kind="stable")
    holders, values = owner[order], everything[order]
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    ends = np.r_[starts[1:], len(values)]
    number = np.empty(len(values), np.int64)
    number[order] = np.repeat(np.arange(len(starts)), ends - starts)
    label = np.arange(len(sets))
    offset = np.r_[0, np.cumsum(sizes)]
    for i in range(len(sets)):
        common = np.zeros(len(sets), np.int64)
        mine = number[offset[i] : offset[i + 1]]
        for at in range(0, len(mine), 1024):
            part = mine[at : at + 1024]
            part = part[ends[part] - starts[part] > 1]
            if len(part):
                common += np.bincount(np.concatenate([holders[s:e] for s, e in zip(starts[part], ends[part])]), minlength=len(sets))
        near = np.flatnonzero(100 * common >= PERCENT * (sizes + sizes[i] - common))
        near = near[(near > i) & (label[near] != label[i])]
        merge(label, np.full(len(near), i), near)
    return label


def group_documents(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_key, n_shingles, component_id and group_key per row of ``docs``.

    ``component_id`` is the smallest id among the documents that a row is
    connected with, itself included; ``group_key`` is the same for all of
    them. Texts that are null or have no words are linked with nothing, not
    even with each other (group_key is null). Rows with a null id take part
    and get an id from their group if it has one. Repeated rows stay.
    """
    ship_by_value(__name__)
    keyed = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("text_key"))
    sketched = stable(map_texts(keyed, sketcher(width), "n_shingles bigint, registers binary", "doc_id bigint, text_key binary"))
    texts = stable(
        sketched.where("n_shingles > 0")
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
    )
    length = 2 * BAND_REGISTERS
    bands = [F.xxhash64(F.lit(b), F.substring("registers", b * length + 1, length)) for b in range(BANDS)]
    meeting = in_blocks(texts.select("text_key", F.explode(F.array(*bands)).alias("bucket")), "bucket", "text_key", F.lit(1), BUCKET_BLOCK)
    meeting = meeting.select("text_key", F.col("block").alias("bucket")).join(texts.drop("first_id"), "text_key")
    loose = link_buckets(meeting, "text_key", read_sketches, may_be_similar).distinct()
    groups = connected_groups(loose).withColumnRenamed("node", "text_key")

    members = small_side(groups.join(texts.drop("registers"), "text_key"))
    whole = keyed.join(members.withColumnRenamed("text_key", "_key"), (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    compared = in_blocks(whole.select("root", "text_key", "n_shingles", "text"), "root", "text_key", F.col("n_shingles"), GROUP_BLOCK)
    links = link_blocks(compared, "text_key", "text", compare_sets(width))
    linked = connected_groups(links).select(F.col("node").alias("text_key"), "root")

    grouped = texts.select("text_key", "first_id").join(linked, "text_key", "left").withColumn("group_key", F.coalesce("root", "text_key"))
    smallest = grouped.groupBy("group_key").agg(F.min("first_id").alias("component_id"))
    owners = grouped.select("text_key", "group_key").join(smallest, "group_key")
    own = sketched.drop("registers")
    return own.join(owners, "text_key", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.col("group_key")).alias("group_key"),
    )


def without_near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """One row of ``docs`` for each group, the one with the smallest id; rows without words all stay."""
    kept, key, group = (fresh_name(docs, n) for n in ("_kept", "_key", "_group"))
    found = group_documents(docs, width).where(F.col("doc_id").eqNullSafe(F.col("component_id")) & F.col("group_key").isNotNull())
    firsts = found.groupBy("group_key").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    firsts = firsts.select(F.struct("first.doc_id", "first.text_key").alias(kept))
    marked = docs.withColumn(key, F.unhex(F.md5("text")))
    same = (F.col(key) == F.col(kept)["text_key"]) & F.col("doc_id").eqNullSafe(F.col(kept)["doc_id"])
    wordless = F.coalesce(F.trim(F.regexp_replace("text", r"[\x09-\x0D]", " ")), F.lit("")) == ""
    single = marked.join(firsts, same).dropDuplicates(["doc_id", key]).select(*(F.col(f"`{c}`") for c in docs.columns))
    return single.unionByName(docs.where(wordless))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group; the one with the smallest id of each group is kept."""
    return group_documents(read_documents(spark, tables_dir)).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")
    )
