"""How the word use of each source differs from the other sources of its language.

Each language keeps the terms that enough of its documents hold. A source, and
the whole language, gives each of them a smoothed share of its words, in
billionths. Two sources are as far apart as their shares differ in sum, and a
source's own terms are those whose share is above the language's.

The kept terms of a language are the leaves of a segment tree of counts per
source. Trees are hash-consed: equal subtrees of any sources are one node. Two
trees are priced by walking both at once, and a pair of nodes that comes again
costs nothing. Rare terms lie next to each other, so most of a small source's
tree is a few shared nodes. A task holds the subtrees of one range of terms for
a bounded number of sources; Spark adds the prices of all ranges up.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.corpus import read_documents, small_side
from logweave.session import ship_by_value, stable

#: A term is kept if at least this many documents of the language hold it.
LEAST_DOCUMENTS = 30
#: Added to every count, so that a rare term's share is not taken at face value.
SMOOTHING = 5
#: Shares are whole numbers of billionths.
UNIT = 1_000_000_000
#: A source's own terms that are listed.
TOP_TERMS = 50

#: Distinct terms per source that a task counts before it hands them on.
HELD_TERMS = 300_000
#: Terms in the subtrees of one task, and sources that it compares with as many others.
RANGE_TERMS, PART_SOURCES = 4096, 64

#: For bytes: A-Z become a-z; other ASCII characters separate terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))

COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("documents", pa.int64())])
PRICES = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term, in parts to be added up."""
    words, holders, held = defaultdict(Counter), defaultdict(Counter), 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in words.items():
            terms = pa.array(found.keys(), pa.binary()).cast(pa.string())
            documents = pa.array(map(holders[lang, source].__getitem__, found), pa.int64())
            same = [pa.repeat(pa.scalar(x, pa.string()), len(terms)) for x in (lang, source)]
            yield pa.RecordBatch.from_arrays([*same, terms, pa.array(found.values(), pa.int64()), documents], schema=COUNTS)
        words.clear()
        holders.clear()

    for batch in batches:
        for text, lang, source in zip(batch["text"], batch["lang"].to_pylist(), batch["source"].to_pylist()):
            terms = text.as_py().translate(TERM_BYTES).split()
            known = len(words[lang, source])
            words[lang, source].update(terms)
            holders[lang, source].update(set(terms))
            held += len(words[lang, source]) - known
            if held > HELD_TERMS:
                yield from counted()
                held = 0
    yield from counted()


class Trees:
    """Segment trees over the same leaves, whose equal subtrees are one node."""

    def __init__(self):
        self.numbers: dict = {}
        self.nodes: list = []

    def node(self, content) -> int:
        """The number of a leaf (a count, or None beyond the last term) or of a pair of nodes."""
        number = self.numbers.setdefault(content, len(self.nodes))
        if number == len(self.nodes):
            self.nodes.append(content)
        return number

    def root(self, counts: list[int]) -> int:
        size = 1 << max(0, len(counts) - 1).bit_length()
        level = [self.node(count) for count in counts] + [self.node(None)] * (size - len(counts))
        while len(level) > 1:
            level = [self.node(pair) for pair in zip(level[::2], level[1::2])]
        return level[0]

    def price(self, a: int, b: int, share_a, share_b) -> int:
        """The sum over all leaves of how far the shares of two trees are apart."""
        nodes, known = self.nodes, {}

        def price(a: int, b: int) -> int:
            if (found := known.get((a, b))) is None:
                x, y = nodes[a], nodes[b]
                if x is None:
                    found = 0
                elif type(x) is tuple:
                    found = price(x[0], y[0]) + price(x[1], y[1])
                else:
                    found = abs(share_a(x) - share_b(y))
                known[a, b] = found
            return found

        return price(a, b)


def share_of(total: int, terms: int):
    """The share, in billionths and at least one, that a group of ``total`` words gives a term by its count."""
    return lambda count: 1 + UNIT * (count + SMOOTHING) // (total + SMOOTHING * terms)


def price_range(key: tuple, table: pa.Table) -> pa.Table:
    """Distances of the sources of two parts over one range of terms, and the terms that they use more than their language.

    Rows without a term give a group's words in all; rows without a source are the language's.
    """
    lang, _, low, high = (k.as_py() for k in key)
    counted = pc.is_valid(table["term"])
    groups = {r["source"]: r for r in table.filter(pc.invert(counted)).to_pylist()}
    table, names = table.filter(counted), sorted(groups, key=lambda source: (source is not None, source))
    whole = table.filter(pc.is_null(table["source"])).sort_by([("n", "descending"), ("term", "ascending")])
    terms = whole["term"].combine_chunks()
    counts = np.zeros((len(names), len(terms)), np.int64)
    row = pc.index_in(table["source"], pa.array(names, pa.string())).to_numpy()
    counts[row, pc.index_in(table["term"], terms).to_numpy()] = table["n"].to_numpy()

    trees, found = Trees(), []
    roots = [trees.root(row) for row in counts.tolist()]
    shares = [share_of(groups[name]["n"], groups[name]["terms"]) for name in names]
    for i, source in enumerate(names[1:], 1):
        for j in range(1, i):
            if {groups[source]["own"], groups[names[j]]["own"]} == {low, high}:
                value = trees.price(roots[i], roots[j], shares[i], shares[j])
                found += [(lang, source, "pair", names[j], value), (lang, names[j], "pair", source, value)]
        if low == high:
            used = np.flatnonzero(counts[i])
            below = [shares[0](n_all) - shares[i](n) for n_all, n in counts[:, used][[0, i]].T.tolist()]
            more = sorted((value, terms[at].as_py().encode()) for value, at in zip(below, used.tolist()) if value < 0)
            found += [(lang, source, "term", term.decode(), -value) for value, term in more[:TOP_TERMS]]
    return pa.Table.from_pylist([dict(zip(PRICES.names, row)) for row in found], PRICES)


def compare_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """lang, source, part, item, value and rank for each source of each language in ``docs``.

    ``part`` "pair" has every other source of the language and its distance;
    "term" has up to 50 terms that the source uses more than the language, and by
    how much. Null texts, languages and sources count as empty. A source without
    kept terms has the shares that smoothing gives; in a language without any,
    all distances are 0. Every row counts, also those that repeat.
    """
    ship_by_value(__name__)
    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    texts = docs.select(F.coalesce(docs["text"].cast("binary"), F.lit(b"")).alias("text"), empty("lang"), empty("source"))
    read = texts.mapInArrow(count_terms, "lang string, source string, term string, n bigint, documents bigint")
    counts = read.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    same = Window.partitionBy("lang", "term")  # a row per source
    counts = counts.select(
        "lang", "source", "term", "n",
        F.sum("documents").over(same).alias("holders"),
        F.sum("n").over(same).alias("n_all"),
        (F.min("source").over(same) == F.col("source")).alias("first"),
    )
    counts = stable(counts.where(F.col("holders") >= least_documents))
    whole = counts.where("first").select("lang", F.lit(None).cast("string").alias("source"), "term", F.col("n_all").alias("n"))

    groups = stable(docs.select(empty("lang"), empty("source")).distinct())
    kept = whole.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("n"))
    langs = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / PART_SOURCES).cast("int").alias("parts")).join(kept, "lang", "left")
    langs = small_side(langs.fillna(0, ["terms", "n"]).withColumn("ranges", F.greatest(F.lit(1), F.ceil(F.col("terms") / RANGE_TERMS)).cast("int")))

    sums = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left").fillna(0, ["n"])
    sums = sums.union(langs.select("lang", F.lit(None).cast("string"), "n"))
    every_range = F.explode(F.sequence(F.lit(0), F.col("ranges") - 1))
    sums = sums.join(langs.drop("n"), "lang").select("lang", "source", F.lit(None).cast("string").alias("term"), "n", "terms", "parts", every_range.alias("range"))
    leaves = counts.select("lang", "source", "term", "n").union(whole).join(langs.drop("n"), "lang")
    leaves = leaves.select("lang", "source", "term", "n", "terms", "parts", F.expr("cast(pmod(xxhash64(term), ranges) as int)").alias("range"))

    own = F.when(F.col("source").isNotNull(), F.expr("cast(pmod(xxhash64(source), parts) as int)"))
    meetings = F.expr(
        "if(own is null, flatten(transform(sequence(0, parts - 1), a -> transform(sequence(a, parts - 1), b -> struct(a as low, b as high)))),"
        " transform(sequence(0, parts - 1), b -> struct(least(own, b) as low, greatest(own, b) as high)))"
    )
    dealt = sums.union(leaves).withColumn("own", own).select("*", F.inline(meetings)).drop("parts")
    prices = dealt.groupBy("lang", "range", "low", "high").applyInArrow(price_range, "lang string, source string, part string, item string, value bigint")
    prices = stable(prices)

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = prices.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    own_terms = prices.where("part = 'term'").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", F.row_number().over(ranked)).union(own_terms)


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each one off."""
    return compare_sources(read_documents(spark, tables_dir))
