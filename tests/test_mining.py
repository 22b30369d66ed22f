import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from logweave.operators import mining
from logweave.operators.mining import WILDCARD, cluster_texts


def compare_with_every_template(texts, similarity):
    templates, chosen = [], []
    for words in map(str.split, texts):
        scores = []
        for i, template in enumerate(templates):
            shared = sum(t == w != WILDCARD for t, w in zip(template, words))
            if not words or shared and shared / len(words) >= similarity:
                scores.append((shared, template.count(WILDCARD), -i))
        if scores:
            best = -max(scores)[2]
            templates[best] = [t if t == w else WILDCARD for t, w in zip(templates[best], words)]
        else:
            best = len(templates)
            templates.append(words)
        chosen.append(best)
    return chosen, [" ".join(t) for t in templates]


@settings(max_examples=300, deadline=None)
@given(st.data(), st.integers(0, 7), st.sampled_from([0.3, 0.4, 0.5, 1.0]))
def test_looking_up_rare_tokens_misses_no_template(data, n_tokens, similarity):
    words = st.lists(st.sampled_from(["a", "b", "c", WILDCARD]), min_size=n_tokens, max_size=n_tokens)
    texts = [" ".join(w) for w in data.draw(st.lists(words, max_size=12))]
    assert cluster_texts(texts, similarity) == compare_with_every_template(texts, similarity)


def test_events_of_a_frequent_text_stay_spread(spark, monkeypatch):
    monkeypatch.setattr(mining, "FREQUENT_TEXTS", 1)
    number = F.col("id")
    text = F.when(number < 900, "often").when(number < 990, F.concat(F.lit("rare "), number % 9)).when(number < 998, "new")
    events = spark.range(0, 1000, 1, 8).select("id", text.alias("masked")).repartition(8)
    labels = [("often", 900, 1, "often")] + [(f"rare {i}", 10, 2, "rare <*>") for i in range(9)]
    mapping = spark.createDataFrame(labels, "masked string, n long, template_id long, template string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = mining.assign(events, mapping).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert Counter((r.template_id, r.template) for r in found) == {(1, "often"): 900, (2, "rare <*>"): 90, (None, None): 10}
    assert len({r.task for r in found if r.masked == "often"}) == 8
