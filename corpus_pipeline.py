"""A corpus from raw documents to token files, in five stages.

Each stage takes what the one before it kept. Between stages the documents are
written to shared storage, so a lost executor costs no more than one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from logweave.llm import decontamination, language, mixing, near_duplicates, tokens
from logweave.llm.corpus import read_documents
from logweave.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters, and those in no language that the labelled documents are in."""
    return language.identified(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return decontamination.without_leaks(docs, decontamination.read_benchmark(spark, tables_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for, with the order of the mix."""
    return mixing.mixed_corpus(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the mix as token files, shard by shard and shuffled within shards, and list the documents in them."""
    return tokens.token_table(docs, order=mixing.ORDER)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = work_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
