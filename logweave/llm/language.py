"""Language identification: naive Bayes over hashed character n-grams.

Letters are read in windows of two and three; each window's hash picks a row of
a matrix of log-probabilities, one column per language. The matrix is learned
from labelled documents by counting in Spark, and its size depends only on the
number of hash buckets and languages, so it is broadcast.
"""


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.corpus import fresh_name, read_documents
from logweave.session import ship_by_value

BUCKETS = 1 << 15
#: The model learns from about this many labelled documents at most, drawn at random.
TRAIN_DOCS = 20_000
SMOOTHING = 0.1
#: Texts are scored together up to this many characters; longer ones in pieces.
PIECE_CHARS = 1 << 20
UNKNOWN = "und"


def gram_rows(text: str) -> np.ndarray:
    """The matrix row of every window of two and three characters of a lower-cased text.

    ASCII characters other than letters count as spaces.
    """
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    code[(code < 97) | ((code > 122) & (code < 128))] = 32
    if len(code) < 3:
        return np.zeros((0, 2), np.uint32)
    two = code[:-1] * np.uint32(0x9E3779B1) + code[1:]
    three = two[:-1] * np.uint32(0x85EBCA6B) + code[2:]
    mixed = np.stack([two[:-1], three], axis=1) * np.uint32(0xC2B2AE35)
    return mixed >> np.uint32(32 - 15)


def pieces(texts: list[str]):
    """Groups (text numbers, joined text, where each text begins), of bounded length.

    Three spaces keep windows from reaching into the next text.
    """
    numbers, parts, starts, length = [], [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text), PIECE_CHARS):
            part = text[at : at + PIECE_CHARS + 2].lower()
            numbers.append(i)
            starts.append(length)
            parts.append(part)
            length += len(part) + 3
            if length >= PIECE_CHARS:
                yield numbers, "  " + "   ".join(parts) + "   ", starts
                numbers, parts, starts, length = [], [], [], 0
    if parts:
        yield numbers, "  " + "   ".join(parts) + "   ", starts


def count_grams(batches):
    """Count windows per language and matrix row; runs on the executors."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            here = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for _, text, _ in pieces(list(texts)):
                here += np.bincount(gram_rows(text).ravel(), minlength=BUCKETS)
    for lang, here in counts.items():
        rows = np.flatnonzero(here)
        yield pd.DataFrame({"lang": lang, "row": rows, "n": here[rows]})


def learn_languages(labelled: DataFrame, train_docs: int = TRAIN_DOCS, seed: int = 3) -> tuple[list[str], np.ndarray]:
    """The languages, in order, and log-probabilities (BUCKETS, languages), from columns text and lang.

    Rows with a null text or language are ignored. With more than
    ``train_docs`` rows, about that many are drawn by a hash of the text. Only
    counts reach the driver: one number per language and bucket.
    """
    ship_by_value(__name__)
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    share = min(1.0, train_docs / max(1, labelled.select("lang").count()))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 30)) < int(share * (1 << 30))
    counts = labelled.where(drawn).mapInPandas(count_grams, "lang string, row int, n bigint")
    counts = counts.groupBy("lang", "row").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(langs)), SMOOTHING)
    table[counts["row"], np.searchsorted(langs, counts["lang"])] += counts["n"]
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32)


def predicted_language(spark: SparkSession, model: tuple[list[str], np.ndarray]) -> Column:
    """A struct column (lang, score) for the column ``text``.

    ``lang`` is ``und`` with score 0 where the text is null or has no letter,
    or where the model knows no language. ``score`` is the language's
    probability among those known, all equally likely beforehand.
    """
    ship_by_value(__name__)
    known = spark.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        langs, logs = known.value
        readable = [t if t and langs and any(map(str.isalpha, t)) else "" for t in texts]
        sums = np.zeros((len(readable), max(1, len(langs))))
        for numbers, text, starts in pieces(readable):
            scores = logs[gram_rows(text)].sum(axis=1)
            np.add.at(sums, numbers, np.add.reduceat(scores, starts, axis=0))
        chances = np.exp(sums - sums.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        best = chances.argmax(axis=1)
        lang = [langs[b] if t else UNKNOWN for b, t in zip(best, readable)]
        return pd.DataFrame({"lang": lang, "score": np.where([bool(t) for t in readable], chances.max(axis=1), 0.0)})

    return F.pandas_udf(predict, "lang string, score double")("text")


def held_out() -> Column:
    """Documents that are never learned from: a quarter, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` in a known language: no ``und``, and a score of ``least_score`` or more."""
    found = fresh_name(docs, "_found")
    model = learn_languages(docs)
    known = docs.withColumn(found, predicted_language(docs.sparkSession, model))
    return known.where((F.col(found)["lang"] != UNKNOWN) & (F.col(found)["score"] >= least_score)).drop(found)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = read_documents(spark, tables_dir)
    found = predicted_language(spark, learn_languages(docs.where(~held_out())))
    return docs.select("doc_id", "text", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
