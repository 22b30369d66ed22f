"""Triage model: learn from human labels to score events as actionable or noise.

A Spark ML pipeline (distributed training and scoring): categorical event
fields are indexed and one-hot encoded, the masked message is hashed into
term features, and a logistic regression gives ``p_actionable``.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.text import throwable_type, tokens
from logweave.plans.analysis import Settings, events_table, load
from logweave.session import stable

CATEGORICAL = ["level", "logger", "throwable", "template", "first_tag"]
HOLDOUT_BUCKETS = 5


def latest_labels(labels: DataFrame) -> DataFrame:
    """The latest label per event; on equal times 'actionable' wins."""
    w = Window.partitionBy("source", "line_start").orderBy(
        F.desc("labeled_at"), F.when(F.col("label") == "actionable", 0).otherwise(1)
    )
    return (
        labels.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("source", "line_start", (F.col("label") == "actionable").cast("double").alias("y"))
    )


def _category(col) -> F.Column:
    """A category value; absent or empty values share the category 'none'."""
    return F.coalesce(F.nullif(col, F.lit("")), F.lit("none"))


def features(events: DataFrame) -> DataFrame:
    return events.select(
        "source", "line_start",
        *[_category(F.col(c)).alias(c) for c in ("level", "logger")],
        _category(throwable_type(F.col("stack_trace"))).alias("throwable"),
        _category(F.col("template")).alias("template"),
        _category(F.try_element_at(F.col("tags"), F.lit(1))).alias("first_tag"),
        tokens(F.lower(F.col("masked"))).alias("words"),
        F.col("ignored").cast("double").alias("ignored_f"),
        F.col("stack_trace").isNotNull().cast("double").alias("has_trace"),
    )


def holdout(col_source="source", col_line="line_start") -> F.Column:
    """True for the fifth of events held out of training (by a hash of the key)."""
    return F.pmod(F.xxhash64(F.col(col_source), F.col(col_line)), F.lit(HOLDOUT_BUCKETS)) == 0


def build_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                            handleInvalid="keep")
    words = HashingTF(inputCol="words", outputCol="words_v", numFeatures=1 << 14)
    assembler = VectorAssembler(
        inputCols=[f"{c}_v" for c in CATEGORICAL] + ["words_v", "ignored_f", "has_trace"], outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="y", maxIter=60, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=indexers + [encoder, words, assembler, lr])


def score(model, feats: DataFrame) -> DataFrame:
    scored = model.transform(feats)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "source", "line_start", p.alias("p_actionable"),
        F.when(p >= 0.5, F.lit("actionable")).otherwise(F.lit("noise")).alias("predicted"),
    )


def train(events: DataFrame, labels: DataFrame):
    """Fit on labeled events outside the held-out fifth; returns ``(model, feats)``."""
    feats = stable(features(events))
    labeled = feats.join(latest_labels(labels), ["source", "line_start"])
    model = build_pipeline().fit(labeled.where(~holdout()))
    return model, feats


def triage_classifier(spark: SparkSession, tables_dir: str, settings: Settings = Settings()) -> DataFrame:
    """Score every event as actionable or noise, learned from triage labels."""
    events = events_table(spark, tables_dir, settings, keep_extra=True)
    model, feats = train(events, load(spark, tables_dir, "triage_labels"))
    return score(model, feats)


def holdout_accuracy(spark: SparkSession, tables_dir: str) -> float:
    """Accuracy on the held-out fifth of labeled events."""
    events = events_table(spark, tables_dir, keep_extra=True)
    labels = load(spark, tables_dir, "triage_labels")
    model, feats = train(events, labels)
    scored = score(model, feats).join(latest_labels(labels), ["source", "line_start"]).where(holdout())
    row = scored.agg(F.avg(((F.col("predicted") == "actionable").cast("double") == F.col("y")).cast("double"))).first()
    return float(row[0])
