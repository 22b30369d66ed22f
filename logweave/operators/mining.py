"""Template mining: cluster masked texts into message templates.

Online clustering in the style of Drain (He et al., ICWS 2017) is
order-dependent, but a text is only ever compared with templates of the same
token count and the same first token (a first token holding a digit counts as
the wildcard ``<*>``). Those blocks are independent, which is the parallelism:

1. Reduce events to distinct masked texts with their count and first position
   ``(source, line_start)``: a partial aggregate, so repeats never shuffle.
2. ``groupBy(block).applyInPandas`` visits a block's texts in first-position
   order. Similarity is the share of positions where the text equals a
   non-wildcard template token. A text joins the most similar template if the
   similarity is at least the threshold (ties: more wildcards, then older),
   turning differing positions into ``<*>``; otherwise it starts a template.
   Candidates are found through a ``(position, token)`` index. A template that
   is similar enough shares several tokens, so it is still found when the
   text's commonest tokens, such as the shared first one, are not looked up.
3. A block of more than ``PART_TEXTS`` texts is clustered in parts, by a hash of
   the text, each in a task of its own. The parts' templates are then clustered
   like texts: where members differ anywhere, the merged template has ``<*>``.
4. Templates are numbered 1..n by their first event, a global numbering of
   the (small) template table, never of the events.

Each distinct text is clustered once, and every event receives its
template's final text.
"""

from collections import Counter
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import tokens
from logweave.operators.numbering import number_rows
from logweave.session import keep, ship_by_value

WILDCARD = "<*>"
DEFAULT_SIMILARITY = 0.4
#: Distinct texts that one task clusters.
PART_TEXTS = 50_000
#: The most frequent texts, whose templates are sent to the events instead of shuffling the events by text.
FREQUENT_TEXTS = 10_000

_BLOCK_OUT = (
    "masked string, n long, first_source string, first_line_start long, n_tokens int, block string, "
    "local_id long, template string"
)


def fewest_shared(n_tokens: int, similarity: float) -> int:
    """Tokens that a text of ``n_tokens`` shares with any template it may join, one at least."""
    shared = max(int(similarity * n_tokens), 1)
    while shared > 1 and (shared - 1) / n_tokens >= similarity:
        shared -= 1
    while shared / n_tokens < similarity:
        shared += 1
    return shared


class TemplateIndex:
    """Templates of one token count, found by the tokens that a text shares with them."""

    def __init__(self, similarity: float):
        self.similarity, self.templates, self.wilds, self.holders = similarity, [], [], {}

    def add(self, words: list) -> int:
        number = len(self.templates)
        self.templates.append(words)
        self.wilds.append(words.count(WILDCARD))
        for place in enumerate(words):
            if place[1] != WILDCARD:
                self.holders.setdefault(place, set()).add(number)
        return number

    def nearest(self, words: list, by_age: bool = False):
        """The most similar template that a text may join, or None. Ties: more wildcards, unless ``by_age``, then the oldest."""
        if not words:
            return 0 if self.templates else None
        holders = sorted((self.holders.get(place, ()) for place in enumerate(words)), key=len)
        needed = fewest_shared(len(words), self.similarity)
        rare, common = holders[: len(words) - needed + 1], holders[len(words) - needed + 1 :]
        shared = Counter(chain.from_iterable(rare))
        ranked = ((n + sum(c in held for held in common), 0 if by_age else self.wilds[c], -c) for c, n in shared.items())
        n_shared, _, best = max(ranked, default=(0, 0, 0))
        return -best if n_shared >= needed else None

    def widen(self, number: int, words: list) -> None:
        """Put wildcards where a text differs from a template."""
        template = self.templates[number]
        for i, word in enumerate(words):
            if template[i] != WILDCARD and template[i] != word:
                self.holders[i, template[i]].discard(number)
                template[i] = WILDCARD
                self.wilds[number] += 1


def cluster_texts(texts, similarity: float = DEFAULT_SIMILARITY):
    """Cluster texts (already in visiting order) of one block.

    Returns ``(local_ids, templates)``: the cluster index of each text and the
    final template text of each cluster.
    """
    index, assigned = TemplateIndex(similarity), []
    for text in texts:
        words = text.split()
        best = index.nearest(words)
        if best is None:
            best = index.add(words)
        else:
            index.widen(best, words)
        assigned.append(best)
    return assigned, [" ".join(t) for t in index.templates]


ship_by_value(__name__)


def _cluster_block_frame(similarity: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["first_source", "first_line_start"], kind="stable")
        ids, texts = cluster_texts(pdf["masked"].tolist(), similarity)
        return pdf.assign(local_id=ids, template=[texts[i] for i in ids])
    return run


def block_of(text: Column) -> list:
    """The columns ``n_tokens`` and ``block``, which texts of one template share."""
    toks = tokens(text)
    head = F.coalesce(F.try_element_at(toks, F.lit(1)), F.lit(""))
    return [
        F.size(toks).cast("int").alias("n_tokens"),
        F.when(head.rlike(r"(?U)\d"), F.lit(WILDCARD)).otherwise(head).alias("block"),
    ]


def cluster_distinct_texts(events: DataFrame, text_col: str = "masked", order_cols=("source", "line_start"),
                           similarity: float = DEFAULT_SIMILARITY) -> DataFrame:
    """One row per distinct text: its count, first position, block and cluster.

    Output: ``masked, n, first_source, first_line_start, n_tokens, block,
    local_id, template`` (``template`` is the cluster's final text).
    """
    first = F.min(F.struct(*[F.col(c) for c in order_cols]))
    distinct = events.groupBy(F.col(text_col).alias("masked")).agg(
        F.count(F.lit(1)).alias("n"), first.alias("first")
    )
    blocked = keep(distinct.select(
        "masked", "n",
        F.col("first").getField(order_cols[0]).cast("string").alias("first_source"),
        F.col("first").getField(order_cols[1]).cast("long").alias("first_line_start"),
        *block_of(F.col("masked")),
    ))
    cluster = _cluster_block_frame(similarity)
    sizes = blocked.groupBy("n_tokens", "block").agg(F.ceil(F.count(F.lit(1)) / PART_TEXTS).cast("int").alias("parts"))
    large = sizes.where("parts > 1")
    if large.isEmpty():
        return blocked.groupBy("n_tokens", "block").applyInPandas(cluster, _BLOCK_OUT)
    return _cluster_in_parts(blocked, large, cluster)


def _cluster_in_parts(blocked: DataFrame, large: DataFrame, cluster) -> DataFrame:
    """Cluster the parts of large blocks on their own, then the templates of those parts."""
    keys = ["n_tokens", "block"]
    part = F.pmod(F.xxhash64("masked"), F.coalesce("parts", F.lit(1))).cast("int").alias("part")
    parted = blocked.join(large, keys, "left").select(*blocked.columns, F.col("parts").isNotNull().alias("is_large"), part)
    found = keep(parted.groupBy(*keys, "part").applyInPandas(cluster, f"{_BLOCK_OUT}, is_large boolean, part int"))
    templates = found.where("is_large").groupBy(*keys, "part", F.col("local_id").alias("part_id")).agg(
        F.any_value("template").alias("masked"), F.min(F.struct("first_source", "first_line_start")).alias("first")
    )
    templates = templates.select(*keys, "part", "part_id", "masked", "first.*")
    merged = templates.groupBy(*keys).applyInPandas(
        cluster,
        "n_tokens int, block string, part int, part_id long, masked string, first_source string, first_line_start long, "
        "local_id long, template string",
    ).select(*keys, "part", F.col("part_id").alias("local_id"), F.col("local_id").alias("merged_id"), F.col("template").alias("merged"))
    return found.join(merged, [*keys, "part", "local_id"], "left").select(
        "masked", "n", "first_source", "first_line_start", *keys,
        F.coalesce("merged_id", "local_id").alias("local_id"), F.coalesce("merged", "template").alias("template"),
    )


def mine(events: DataFrame, text_col: str = "masked", order_cols=("source", "line_start"),
         similarity: float = DEFAULT_SIMILARITY):
    """Mine templates from the ``text_col`` of ``events``.

    Returns ``(templates, mapping)``: ``templates`` has ``template_id, template,
    size`` (events per template); ``mapping`` has ``masked, n, template_id,
    template`` with one row per distinct text, ``n`` being its events.
    """
    # The clustering runs in Python once; later branches reuse the persisted
    # result. It is deterministic, so a lost block is recomputed identically.
    joined = keep(cluster_distinct_texts(events, text_col, order_cols, similarity))
    clusters = joined.groupBy("n_tokens", "block", "local_id").agg(
        F.any_value("template").alias("template"),
        F.sum("n").alias("size"),
        F.min(F.struct("first_source", "first_line_start")).alias("first"),
    )
    numbered = number_rows(keep(clusters), [F.col("first")], "template_id")
    templates = numbered.select("template_id", "template", "size")
    mapping = joined.join(
        numbered.select("n_tokens", "block", "local_id", "template_id"),
        ["n_tokens", "block", "local_id"],
    ).select("masked", "n", "template_id", "template")
    return templates, mapping


def assign(events: DataFrame, mapping: DataFrame, text_col: str = "masked") -> DataFrame:
    """Label every event with the template holding its text.

    A single text can be that of most events, which a shuffle by text would
    send to one task. If the mapping counts the events in ``n``, only those of
    less frequent texts are shuffled.
    """
    labels = mapping.withColumnRenamed("masked", text_col)
    if "n" not in labels.columns:
        return events.join(labels, text_col, "left")
    frequent = keep(labels.orderBy(F.desc("n"), text_col).limit(FREQUENT_TEXTS).drop("n"))
    others = events.join(F.broadcast(frequent.select(text_col)), text_col, "left_anti")
    return events.join(F.broadcast(frequent), text_col).unionByName(others.join(labels.drop("n"), text_col, "left"))
