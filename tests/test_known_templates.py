"""Events labelled by stored templates, against the rules of mining applied one by one."""

import random

from pyspark.sql import functions as F

from logweave.operators import mining
from logweave.operators.known_templates import KnownTemplates, label, newest_version, store_templates
from logweave.operators.mining import WILDCARD, mine


def events(spark, texts):
    return spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "source string, line_start long, masked string")


def some_texts(seed, n):
    rng = random.Random(seed)
    return [" ".join([rng.choice(["job", "disk", "4x"]), *rng.choices("abcdefgh", k=rng.randint(0, 6))]) for _ in range(n)] + ["", " "]


def test_new_texts_take_the_most_similar_template(spark, tmp_path):
    templates, mapping = mine(events(spark, some_texts(1, 150)))
    known = store_templates(templates, mapping, str(tmp_path))
    by_text = {r.masked: r.template_id for r in mapping.collect()}
    tree = {r.template_id: r.template.split() for r in templates.collect()}
    block = lambda words: (len(words), WILDCARD if any(c.isdigit() for c in (words or [""])[0]) else (words or [""])[0])
    new = some_texts(2, 400) + ["unheard of"]
    seen = set()
    for row in label(events(spark, new), known).collect():
        words = row.masked.split()
        scores = [
            (sum(t == w != WILDCARD for t, w in zip(template, words)) / len(words), -i)
            for i, template in tree.items()
            if words and block(template) == block(words)
        ]
        joined = -max(scores)[1] if scores and max(scores)[0] >= 0.4 else None
        expected = by_text.get(row.masked, joined)
        assert row.template_id == expected and row.template == (" ".join(tree[expected]) if expected else None)
        seen.add((row.masked in by_text, expected is None))
    assert seen == {(True, False), (False, False), (False, True)}


def test_versions_stay_as_they_were(spark, tmp_path):
    path = str(tmp_path)
    assert newest_version(spark, path) == 0
    first = store_templates(*mine(events(spark, ["a b", "c d e"])), path)
    second = store_templates(*mine(events(spark, ["c d e"])), path)
    assert (first, second) == (KnownTemplates(path, 1), KnownTemplates(path, 2)) and newest_version(spark, path) == 2
    got = [label(events(spark, ["c d e"]), known).first().template_id for known in (first, second)]
    assert got == [2, 1]


def test_a_large_block_is_clustered_in_parts(spark, monkeypatch):
    rng = random.Random(3)
    kinds = [[f"k{i}", *(f"w{i}{j}" for j in range(8))] for i in range(12)]
    texts = []
    for _ in range(3000):
        words = ["start", *rng.choice(kinds)]
        for place in (4, 7):
            words[place] = f"v{rng.randint(0, 10**6)}"
        texts.append(" ".join(words))
    monkeypatch.setattr(mining, "PART_TEXTS", 200)
    frame = events(spark, [*texts, "other text"])
    found = mining.cluster_distinct_texts(frame).collect()
    assert len(found) == len(set(texts)) + 1
    members = {}
    for row in found:
        members.setdefault((row.n_tokens, row.block, row.local_id, row.template), []).append(row.masked.split())
    assert len(members) == 13  # one per kind, although every part had templates of its own
    for (_, _, _, template), rows in members.items():
        assert template.split() == [c[0] if len(set(c)) == 1 else WILDCARD for c in zip(*rows)]
    templates, mapping = mine(frame)
    assert templates.agg(F.sum("size")).first()[0] == len(texts) + 1 and mapping.count() == len(found)
