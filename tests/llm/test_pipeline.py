"""The stages of the corpus pipeline, one after the other, on small tables."""

import random

import corpus_pipeline
from logweave.llm import mixing


def test_documents_become_token_files_in_shard_order(docs, spark, tmp_path, monkeypatch):
    rng = random.Random(51)
    prose = lambda n: " ".join(rng.choices([f"w{c}" for c in "abcdefghijklmnopqrstuvwxyz"], k=n)) + f" n{rng.random()}"
    rows = [(i, prose(60), "en", "a") for i in range(200)]
    item = prose(30)
    rows += [(500, rows[0][1] + " end", "en", "a"), (501, f"{prose(20)} {item}", "en", "a"), (502, None, "en", "a"), (503, "12 34", "en", "a")]
    docs(rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    mixes = []
    monkeypatch.setattr(mixing, "mixed_corpus", lambda docs, mix=mixing.mixed_corpus: mixes.append(mix(docs)) or mixes[0])
    found = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert {r["doc_id"] for r in found} == set(range(200))
    assert [r["doc_id"] for r in found] == [r["doc_id"] for r in mixes[0].orderBy(*mixing.ORDER).collect()]


def test_an_empty_table_gives_no_documents(docs, spark, tmp_path):
    docs([]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
