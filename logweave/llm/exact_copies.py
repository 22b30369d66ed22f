"""Documents with equal texts, found by tries of whole texts.

Each task inserts the texts that it reads into a Patricia trie: equal starts are
stored once, and where a text ends, its node holds the largest id and the number
of rows. So a text with many copies leaves a task as one row. A trie that grows
too large hands its largest subtree on and goes on without it. What the tasks
hand on is then dealt out by length and hash of the text, and a trie per length
and hash joins equal texts for good; bytes decide, never the hash.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.corpus import fresh_name, read_documents
from logweave.session import ship_by_value, stable

#: Bytes that the trie of a task may hold, and bytes and rows that it hands on at a time.
TRIE_BYTES = 64 << 20
BATCH_BYTES, BATCH_ROWS = 4 << 20, 4096
#: What a node takes besides its bytes.
NODE_BYTES = 300
#: This many groups at most are sent to every executor.
BROADCAST_GROUPS = 100_000
#: A group with more than this share of all rows is hot. There can be no more than 1,000 of them.
HOT_SHARE = 0.001

LEAVES = pa.schema([("text", pa.binary()), ("keep_id", pa.int64()), ("copies", pa.int64()), ("group_size", pa.int64())])
LEAVES_DDL = "text binary, keep_id bigint, copies bigint, group_size bigint"
#: keep_id, rows with that id, all rows
Leaf = tuple[int | None, int, int]


def joined(a: Leaf | None, b: Leaf) -> Leaf:
    """One leaf for the rows of two; null ids are below all others."""
    if a is None:
        return b
    first, second = ((leaf[0] is not None, leaf[0]) for leaf in (a, b))
    larger = a if first == second or (first[0], first[1] or 0) > (second[0], second[1] or 0) else b
    return larger[0], a[1] + b[1] if first == second else larger[1], a[2] + b[2]


class Node:
    __slots__ = ("label", "below", "leaf")

    def __init__(self, label: bytes, leaf: Leaf | None = None):
        self.label, self.below, self.leaf = label, {}, leaf


def common_start(label: bytes, text: bytes, at: int) -> int:
    """Bytes that ``label`` shares with ``text`` from ``at`` on."""
    same, most = 0, min(len(label), len(text) - at)
    while same < most:
        middle = (same + most + 1) // 2
        if label[same:middle] == text[at + same : at + middle]:
            same = middle
        else:
            most = middle - 1
    return same


class Trie:
    """Byte strings with a leaf each; ``size`` estimates the memory they take."""

    def __init__(self):
        self.root, self.sizes = Node(b""), {}

    @property
    def size(self) -> int:
        return sum(self.sizes.values())

    def add(self, text: bytes, leaf: Leaf) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                node.below[text[at]] = Node(text[at:], leaf)
                self.sizes[text[0]] = self.sizes.get(text[0], 0) + len(text) - at + NODE_BYTES
                return
            if not text.startswith(child.label, at):
                same = common_start(child.label, text, at)
                upper = node.below[text[at]] = Node(child.label[:same])
                child.label = child.label[same:]
                upper.below[child.label[0]] = child
                self.sizes[text[0]] += NODE_BYTES
                child = upper
            node, at = child, at + len(child.label)
        node.leaf = joined(node.leaf, leaf)

    def leaves(self, start: int | None = None) -> Iterator[tuple[bytes, Leaf]]:
        """Every text and its leaf; with ``start``, those of the subtree of that first byte."""
        nodes = [(b"", self.root if start is None else self.root.below[start])]
        while nodes:
            before, node = nodes.pop()
            text = before + node.label
            if node.leaf:
                yield text, node.leaf
            nodes += [(text, child) for child in node.below.values()]

    def take_largest(self) -> Iterator[tuple[bytes, Leaf]]:
        """The leaves of the largest subtree, which is then removed."""
        start = max(self.sizes, key=self.sizes.get)
        yield from self.leaves(start)
        del self.sizes[start], self.root.below[start]


def in_batches(leaves: Iterator[tuple[bytes, Leaf]]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for text, leaf in leaves:
        rows.append((text, *leaf))
        size += len(text)
        if size > BATCH_BYTES or len(rows) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), LEAVES.types)], schema=LEAVES)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), LEAVES.types)], schema=LEAVES)


def gather_texts(most_bytes: int):
    """Join the equal texts that a task reads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, added = Trie(), 0
        for batch in batches:
            for text, doc_id in zip(batch["text"], batch["doc_id"]):
                trie.add(text := text.as_py(), (doc_id.as_py(), 1, 1))
                added += len(text) + 2 * NODE_BYTES  # the trie grows by less
                if added > most_bytes:
                    while trie.size > most_bytes / 2:
                        yield from in_batches(trie.take_largest())
                    added = trie.size
        yield from in_batches(trie.leaves())

    return run


def join_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join equal texts from all tasks; rows come sorted by length and hash. Single texts are left out."""

    def groups() -> Iterator[tuple[str, Leaf]]:
        trie, last = Trie(), None
        for batch in batches:
            for size, key, text, *leaf in zip(*(batch[c] for c in ("size", "key", "text", "keep_id", "copies", "group_size"))):
                if last != (last := (size.as_py(), key.as_py())):
                    yield from trie.leaves()
                    trie = Trie()
                trie.add(text.as_py(), tuple(x.as_py() for x in leaf))
        yield from trie.leaves()

    return in_batches((hashlib.sha256(text).hexdigest().encode(), leaf) for text, leaf in groups() if leaf[2] > 1)


def content(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].cast("binary"), F.lit(b""))


def repeated_texts(docs: DataFrame) -> DataFrame:
    """text_sha256, keep_id, copies and group_size of every text that several rows hold.

    ``copies`` counts the rows that have the id that stays.
    """
    ship_by_value(__name__)
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), content(docs).alias("text"))
    gathered = texts.mapInArrow(gather_texts(TRIE_BYTES), LEAVES_DDL)
    dealt = gathered.select("*", F.octet_length("text").alias("size"), F.xxhash64("text").alias("key"))
    dealt = dealt.repartition("size", "key").sortWithinPartitions("size", "key")
    found = dealt.mapInArrow(join_texts, LEAVES_DDL)
    return found.select(F.col("text").cast("string").alias("text_sha256"), "keep_id", "copies", "group_size")


def with_copies(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct column ``name``: text_sha256, keep_id, copies and group_size.

    Texts are equal if their bytes are; a null text counts as empty. ``keep_id``
    is the largest doc_id with that text, null only if all are.
    """
    groups = stable(repeated_texts(docs))
    digest, group, key = (fresh_name(docs, c) for c in ("_digest", "_group", "_key"))
    keyed = docs.withColumn(digest, F.sha2(content(docs), 256))
    groups = groups.select(F.col("text_sha256").alias(key), F.struct("keep_id", "copies", "group_size").alias(group))
    if groups.count() <= BROADCAST_GROUPS:
        found = keyed.join(F.broadcast(groups), F.col(digest) == F.col(key), "left")
    else:  # rows of hot groups find theirs without a shuffle, and are then spread over all tasks
        hot = F.col(f"{group}.group_size") > HOT_SHARE * docs.count()
        marked = keyed.join(F.broadcast(groups.where(hot)), F.col(digest) == F.col(key), "left")
        first, spread = f"{group}_hot", f"{key}_spread"
        marked = marked.withColumnRenamed(group, first).drop(key)
        marked = marked.withColumn(spread, F.when(F.col(first).isNull(), F.col(digest)).otherwise(F.col("doc_id").cast("string")))
        found = marked.join(groups.where(~hot), F.col(spread) == F.col(key), "left")
        found = found.withColumn(group, F.coalesce(first, group)).drop(first, spread)
    alone = F.struct(F.col("doc_id").cast("long").alias("keep_id"), F.lit(1).cast("long").alias("copies"), F.lit(1).cast("long").alias("group_size"))
    found = found.withColumn(group, F.coalesce(group, alone))
    return found.withColumn(name, F.struct(F.col(digest).alias("text_sha256"), f"{group}.*")).drop(digest, group, key)


def without_copies(docs: DataFrame) -> DataFrame:
    """One row per distinct text, the one with the largest doc_id; all columns stay.

    Of rows that repeat both id and text, any one stays.
    """
    name = fresh_name(docs, "_copies")
    kept = with_copies(docs, name)
    kept = kept.where(kept["doc_id"].eqNullSafe(F.col(f"{name}.keep_id")))
    digest = fresh_name(docs, "_text_key")
    repeated = kept.where(f"{name}.copies > 1").withColumn(digest, F.col(f"{name}.text_sha256")).dropDuplicates([digest])
    return kept.where(f"{name}.copies = 1").drop(name).union(repeated.drop(name, digest))


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each document's text, and how many share it.

    Rows that repeat the id that stays are all marked as kept.
    """
    found = with_copies(read_documents(spark, tables_dir).select("doc_id", "text"), "copies")
    kept = F.col("doc_id").eqNullSafe(F.col("copies.keep_id")).alias("kept")
    return found.select("doc_id", "copies.keep_id", "copies.group_size", kept, "copies.text_sha256")
