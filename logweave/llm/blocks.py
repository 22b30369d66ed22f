"""Comparing the members of buckets and groups, in tasks of bounded size.

A task joins the items that it finds similar into groups and returns one link
per item, to the first of its group, so its output never holds all pairs.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from logweave.session import ship_by_value

#: Pairs that are compared at a time.
PAIRS = 8192


def in_blocks(rows: DataFrame, group: str, node: str, weight: Column, most: int) -> DataFrame:
    """Rows of groups with several members, with the column ``block`` for the comparisons they take part in.

    A group whose weights exceed ``most`` is split into parts by a hash of
    ``node``, and each two parts meet in a block of their own.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.ceil(F.sum(weight) / most).cast("int").alias("_parts"))
    part = F.pmod(F.xxhash64(node), F.col("_parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("_parts"), F.lit(1)) - 1))
    return (
        rows.join(sizes.where("_n > 1"), group)
        .withColumn("_part", part)
        .withColumn("_other", other)
        .withColumn("block", F.xxhash64(group, F.least("_part", "_other"), F.greatest("_part", "_other")))
        .drop("_n", "_parts", "_part", "_other")
    )


def runs_of(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole runs of rows with the same key, from batches sorted by it."""
    held = []
    for batch in batches:
        keys = batch[key].to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and len(keys) and held[-1][key][-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if len(changes):
            yield pa.Table.from_batches([*held, batch.slice(0, changes[-1])])
            held = [batch.slice(changes[-1])]
        elif len(keys):
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked items; ``label`` maps each item to its group's first item."""
    for i, j in zip(a, b):
        x, y = label[i], label[j]
        if x != y:
            label[label == max(x, y)] = min(x, y)


def links_to_first(table: pa.Table, node: str, label: np.ndarray) -> pa.RecordBatch:
    linked = np.flatnonzero(label != np.arange(len(label)))
    nodes = table[node].combine_chunks()
    return pa.RecordBatch.from_arrays([nodes.take(pa.array(linked)), nodes.take(pa.array(label[linked]))], ["a", "b"])


def link_buckets(rows: DataFrame, node: str, read: Callable, near: Callable) -> DataFrame:
    """Links (a, b) between the nodes of the same ``bucket`` that are near each other.

    ``read`` turns a table into arrays, one entry per row; ``near`` takes those
    entries for the first and the second rows of many pairs and tells which
    are near. Buckets are compared all at once: each row with the next one of
    its bucket, then with the one after, and so on, if not linked already.
    """
    ship_by_value(__name__)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of(batches, "bucket"):
            bucket = table["bucket"].to_numpy()
            shared = np.r_[False, bucket[1:] == bucket[:-1]]
            shared |= np.r_[shared[1:], False]
            table, bucket = table.filter(pa.array(shared)), bucket[shared]
            arrays, label = read(table), np.arange(len(bucket))
            edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True][: len(bucket) + 1])
            sizes = np.diff(edges)
            starts, ends = np.repeat(edges[:-1], sizes), np.repeat(edges[1:], sizes)
            first, step = label, 0
            while len(first):
                step += 1
                first = first[first + step < len(bucket)]
                first = first[bucket[first] == bucket[first + step]]
                for at in range(0, len(first), PAIRS):
                    i = first[at : at + PAIRS]
                    i = i[label[i] != label[i + step]]
                    if len(i):
                        i = i[near(*(x[i] for x in arrays), *(x[i + step] for x in arrays))]
                    for start, end, one in zip(starts[i].tolist(), ends[i].tolist(), i.tolist()):
                        merge_one(label, start, end, one, one + step)
            yield links_to_first(table, node, label)

    kind = rows.schema[node].dataType.simpleString()
    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(link, f"a {kind}, b {kind}")


def merge_one(label: np.ndarray, start: int, end: int, i: int, j: int) -> None:
    """As ``merge`` for one pair within the rows ``start`` to ``end``."""
    x, y = label[i], label[j]
    if x != y:
        here = label[start:end]
        here[here == max(x, y)] = min(x, y)


def link_blocks(rows: DataFrame, node: str, value: str, compare: Callable[[list], np.ndarray]) -> DataFrame:
    """Links (a, b) between the nodes of the same ``block`` that ``compare`` connects.

    It takes the values of a block, one per node, and returns for each the
    place of the first one that it is connected with.
    """
    ship_by_value(__name__)
    ship_by_value(compare.__module__)
    kind = rows.schema[node].dataType
    schema = pa.schema([("a", to_arrow_type(kind)), ("b", to_arrow_type(kind))])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of(batches, "block"):
            block = table["block"].to_numpy()
            edges = np.flatnonzero(np.r_[True, block[1:] != block[:-1], True])
            for start, end in zip(edges, edges[1:]):
                some = table.slice(start, end - start)
                found = links_to_first(some, node, compare(some[value].to_pylist()))
                if len(found):
                    yield found.cast(schema)

    kind = kind.simpleString()
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(link, f"a {kind}, b {kind}")
