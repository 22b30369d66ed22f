"""Distances between sources against SQL and plain sums."""

import random
from collections import Counter

import pytest

from logweave.llm import source_divergence
from logweave.llm.source_divergence import Trees, audit_sources, compare_sources, share_of


def test_audit_equals_its_sql(tables_against_sql):
    tables_against_sql(audit_sources, "source_divergence.sql")


def test_equal_subtrees_are_one_node():
    trees = Trees()
    a, b = trees.root([3, 1, 0, 0, 0, 0, 0]), trees.root([2, 1, 0, 0, 0, 0, 0])
    assert len(trees.nodes) == 14 and trees.root([3, 1, 0, 0, 0, 0, 0]) == a
    share = share_of(9, 7)
    assert trees.price(a, b, share, share) == share(3) - share(2) and trees.price(a, a, share, share) == 0


@pytest.mark.parametrize("small", [False, True])
def test_distances_equal_plain_sums(docs, monkeypatch, small):
    if small:  # many ranges and parts, and tasks that hand on their counts early
        monkeypatch.setattr(source_divergence, "RANGE_TERMS", 7)
        monkeypatch.setattr(source_divergence, "PART_SOURCES", 2)
        monkeypatch.setattr(source_divergence, "HELD_TERMS", 20)
    rng = random.Random(41)
    rows = [(i, " ".join(rng.choices("Ä b1c D-e f g h ij kl mn op q r s t u".split(), k=20)), rng.choice("xy"), rng.choice("ABCDEF")) for i in range(300)]
    rows += [(900, None, "x", None), (901, "", "z", "A"), (902, "rare", "z", "B"), (903, "b b", None, None), (903, "b b", None, None)]
    counts = {}
    for _, text, lang, source in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c if c > "\x7f" or "a" <= c <= "z" else " " for c in text or "")
        counts.setdefault((lang or "", source or ""), []).append(text.split())
    expected = set()
    for lang in ("x", "y", "z", ""):
        own = {s: texts for (l, s), texts in counts.items() if l == lang}
        holders = Counter(t for texts in own.values() for text in texts for t in set(text))
        kept = sorted(t for t, n in holders.items() if n >= 30)
        sums = {s: Counter(t for text in texts for t in text if t in kept) for s, texts in own.items()}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept)) for t in kept}
        shares, q = {s: share(c) for s, c in sums.items()}, share(sum(sums.values(), Counter()))
        for s, p in shares.items():
            pairs = sorted((-sum(abs(p[t] - other[t]) for t in kept), o) for o, other in shares.items() if o != s)
            terms = sorted((q[t] - p[t], t.encode(), t) for t in kept if sums[s][t] and p[t] > q[t])
            expected |= {(lang, s, "pair", o, -v, i) for i, (v, o) in enumerate(pairs, 1)}
            expected |= {(lang, s, "term", t, -v, i) for i, (v, _, t) in enumerate(terms[:50], 1)}
    table = docs(rows, "doc_id bigint, text string, lang string, source string, term string, n int")
    assert set(map(tuple, compare_sources(table).collect())) == expected
    assert compare_sources(docs([])).count() == 0
