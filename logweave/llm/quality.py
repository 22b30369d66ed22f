"""Quality rules: documents whose statistics are easily isolated are anomalous.

Every text gets a few counts (words, symbols, repeated lines and phrases). For
each rule, a statistic made of these counts, a forest of random splits is grown
on a sample of documents; a value far from the others is cut off after few
splits. How short a path has to be before a document is rejected is calibrated
on labelled rows, rule by rule.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.corpus import map_texts, read_documents
from logweave.session import ship_by_value, stable

COUNTS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_lines bigint, n_digits bigint, n_marked_words bigint"
)
SYMBOLS = b"#*$%&|<>"
DIGITS = b"0123456789"

#: A document with fewer words, or a larger part of its words in repeated phrases, fails outright.
FEWEST_WORDS = 50
MOST_REPEATED = 0.5

#: The forests grow on this many documents at most, drawn at random.
SAMPLE_ROWS = 8192
TREES = 64
ROWS_PER_TREE = 256
#: A rule may reject one good document for this many bad ones.
BAD_PER_GOOD = 50
#: A rule is used if chance would give it its gain less often than this.
MOST_CHANCE = 1e-6


def count_rules():
    """The function that counts one text; a null text counts as empty."""

    def counts(text: str | None) -> tuple:
        raw = (text or "").encode("utf-8", "surrogatepass")
        words = raw.split()  # of bytes: at ASCII white space only
        n = len(words)
        chars = len(text or "") - (len(raw) - sum(map(len, words)))
        lines = [line for line in raw.split(b"\n") if line.strip()]
        repeated = 0
        if n > 3:
            numbers: dict[bytes, int] = {}
            ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
            _, pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)
            _, which, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
            again = times[which] > 1
            covered = np.zeros(n, bool)
            for shift in range(3):
                covered[shift : n - 2 + shift] |= again
            repeated = int(covered.sum())
        marked = sum(w.translate(None, SYMBOLS) != w for w in words) if raw.translate(None, SYMBOLS) != raw else 0
        without = lambda drop: len(raw) - len(raw.translate(None, drop))
        return n, chars, without(SYMBOLS), len(lines) - len(set(lines)), repeated, len(lines), without(DIGITS), marked

    return counts


def rule_statistics() -> dict[str, Column]:
    """The rules, each a share of the document, so that length alone is no anomaly."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "marked_words": F.col("n_marked_words") / words,
        "word_length": F.col("word_chars") / words,
        "repeated_words": F.col("n_repeat_words") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "digits_per_word": F.col("n_digits") / words,
    }


def grow_trees(values: np.ndarray, trees: int, rows: int, seed: int) -> np.ndarray:
    """Random splits of one statistic: an array (trees, nodes, 2) of split points and depths.

    Nodes lie as in a heap. A node without a split has the point NaN; its
    depth counts the splits that its remaining rows would still need.
    """
    rng = np.random.default_rng(seed)
    levels = int(np.ceil(np.log2(max(2, min(rows, len(values))))))
    forest = np.full((trees, 2 ** (levels + 1), 2), np.nan)
    for tree in forest:
        waiting = [(1, 0, rng.choice(values, min(rows, len(values)), replace=False))]
        while waiting:
            node, depth, here = waiting.pop()
            if depth == levels or len(here) < 2 or here.min() == here.max():
                n = len(here)
                tree[node, 1] = depth + (2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else n - 1 if n else 0)
                continue
            tree[node] = rng.uniform(here.min(), here.max()), depth
            waiting += [
                (2 * node, depth + 1, here[here <= tree[node, 0]]),
                (2 * node + 1, depth + 1, here[here > tree[node, 0]]),
            ]
    return forest


def path_lengths(values: np.ndarray, forest: np.ndarray) -> np.ndarray:
    """The mean number of splits that isolate each value."""
    total = np.zeros(len(values))
    for tree in forest:
        node = np.ones(len(values), int)
        for _ in range(int(np.log2(len(tree)))):
            point = tree[node, 0]
            node = np.where(np.isnan(point), node, 2 * node + (values > point))
        total += tree[node, 1]
    return total / len(forest)


def grow_forests(statistics: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> dict[str, np.ndarray]:
    """A forest per rule, from about ``sample_rows`` documents at most, drawn by a hash of the row."""
    rules = list(rule_statistics())
    share = min(1.0, sample_rows / max(1, statistics.count()))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id", *rules), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = statistics.where(drawn).select(*rules).orderBy(*rules).toPandas()
    return {r: grow_trees(sample[r].to_numpy(float), TREES, ROWS_PER_TREE, seed + i) for i, r in enumerate(rules) if len(sample)}


def with_paths(statistics: DataFrame, forests: dict[str, np.ndarray]) -> DataFrame:
    """Add ``paths``: the path length for each rule, in the order of ``forests``."""
    ship_by_value(__name__)
    grown = statistics.sparkSession.sparkContext.broadcast(forests)
    import pandas as pd

    def paths(*columns: pd.Series) -> pd.Series:
        found = [path_lengths(c.to_numpy(float), f) for c, f in zip(columns, grown.value.values())]
        return pd.Series(list(np.stack(found, axis=1)))

    column = F.pandas_udf(paths, "array<double>")(*forests) if forests else F.array().cast("array<double>")
    return statistics.withColumn("paths", column)


def calibrate(scored: DataFrame, labels: DataFrame, n_rules: int) -> list[float]:
    """For each rule, the path length below which documents are rejected (0: never).

    The rules take turns, and each one answers for the labelled rows that the
    rules before it have left. Its threshold rejects the most bad rows after
    each lost good one has been charged as ``BAD_PER_GOOD`` bad ones. A rule
    whose gain may be chance is not used, as its threshold would be a guess.
    """
    labelled = scored.join(labels.select("doc_id", "quality").where("quality is not null"), "doc_id")
    labelled, limits = stable(labelled.select("quality", "paths")), []
    bad = F.count(F.when(F.col("quality") == 0, 1)).alias("bad")
    for rule in range(n_rules):
        path = F.col("paths")[rule]
        step = F.floor(path * 20).alias("step")
        gain = F.sum(F.when(F.col("quality") == 0, 1).otherwise(-BAD_PER_GOOD)).alias("gain")
        gains = labelled.groupBy(step).agg(gain, bad, F.count(F.lit(1)).alias("n")).toPandas().sort_values("step")
        gained = gains.gain.cumsum()
        share = gains.bad.sum() / max(1, gains.n.sum())  # so often is a row drawn at random bad
        limits.append(float(gains.step[gained.idxmax()] + 1) / 20 if len(gains) and gained.max() > 0 and share ** float(gained.max()) < MOST_CHANCE else 0.0)
        labelled = labelled.where(path >= limits[-1])
    return limits


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, base_failed, rejected_by (the rules that found an anomaly) and kept, per row of ``docs``.

    Null and empty texts have no words and fail. Without labelled rows no rule
    has a threshold, and only the outright limits apply. Repeated rows get the
    same verdict; an empty table gives no rows.
    """
    base_failed = (F.col("n_words") < FEWEST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counted = map_texts(docs, count_rules, COUNTS).withColumns(rule_statistics())
    counted = stable(counted.withColumn("base_failed", base_failed))
    forests = grow_forests(counted.where(~F.col("base_failed")))
    scored = with_paths(counted, forests)
    limits = calibrate(scored.where(~F.col("base_failed")), labels, len(forests))
    short = [F.when(F.col("paths")[i] < limit, F.lit(rule)) for i, (rule, limit) in enumerate(zip(forests, limits))]
    rejected = F.array_compact(F.array(*short)) if short else F.array().cast("array<string>")
    return scored.withColumn("rejected_by", rejected).withColumn(
        "kept", ~F.col("base_failed") & (F.size("rejected_by") == 0)
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document, calibrated on the labels table."""
    labels = spark.read.schema("doc_id bigint, quality int").parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    judged = judge_documents(read_documents(spark, tables_dir), labels)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"
    )
