"""Stored templates, by which later events are labelled without mining again.

A run stores its templates as a new version: below ``templates`` the search
tree, whose levels are token count, first token and then the templates, and below
``texts`` the template of every text that was mined. A version never changes, so
whoever keeps to one gives equal texts the same template for good.

A text that was mined has its template. Any other goes down the tree to the
templates of its token count and first token, and takes the most similar one that
it could join when mining (ties: the lowest id), or none.
"""

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.mining import DEFAULT_SIMILARITY, TemplateIndex, assign, block_of
from logweave.session import ship_by_value
from logweave.sources.tables import read_folder

TEMPLATES = "template_id long, template string, n_tokens int, block string, version long"
TEXTS = "masked string, template_id long, version long"
#: New texts of one block are matched in so many tasks.
SPREAD = 16

ship_by_value(__name__)


@dataclass(frozen=True)
class KnownTemplates:
    """One stored version of the templates below ``path``."""

    path: str
    version: int


def newest_version(spark: SparkSession, path: str) -> int:
    """The latest complete version below ``path``, 0 if there is none."""
    return read_folder(spark, f"{path}/templates", TEMPLATES).agg(F.max("version")).first()[0] or 0


def store_templates(templates: DataFrame, mapping: DataFrame, path: str) -> KnownTemplates:
    """Store what ``mine`` returned as the next version. Its templates are written last, so it shows only when complete."""
    version = newest_version(templates.sparkSession, path) + 1
    mapping.select("masked", "template_id").write.mode("overwrite").parquet(f"{path}/texts/version={version}")
    tree = templates.select("template_id", "template", *block_of(F.col("template")))
    tree.write.mode("overwrite").parquet(f"{path}/templates/version={version}")
    return KnownTemplates(path, version)


def _match(similarity: float):
    def run(texts: pd.DataFrame, templates: pd.DataFrame) -> pd.DataFrame:
        templates = templates.sort_values("template_id")
        ids, index = templates["template_id"].tolist(), TemplateIndex(similarity)
        for template in templates["template"]:
            index.add(template.split())
        found = [index.nearest(text.split(), by_age=True) for text in texts["masked"]]
        rows = [(text, ids[i]) for text, i in zip(texts["masked"], found) if i is not None]
        return pd.DataFrame(rows, columns=["masked", "template_id"])
    return run


def label(events: DataFrame, known: KnownTemplates, similarity: float = DEFAULT_SIMILARITY) -> DataFrame:
    """``events`` with ``template_id`` and ``template`` by their ``masked`` text; both null where no template fits."""
    spark = events.sparkSession
    version = F.col("version") == known.version
    templates = read_folder(spark, f"{known.path}/templates", TEMPLATES).where(version).drop("version")
    mined = read_folder(spark, f"{known.path}/texts", TEXTS).where(version).drop("version")

    texts = events.select("masked").distinct().join(mined, "masked", "left")
    part = F.pmod(F.xxhash64("masked"), F.lit(SPREAD)).cast("int").alias("part")
    new = texts.where("template_id is null").select("masked", *block_of(F.col("masked")), part)
    keys = ["n_tokens", "block", "part"]
    everywhere = templates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    matched = new.groupBy(*keys).cogroup(everywhere.groupBy(*keys)).applyInPandas(_match(similarity), "masked string, template_id long")
    mapping = texts.where("template_id is not null").union(matched).join(templates.select("template_id", "template"), "template_id")
    return assign(events, mapping)
