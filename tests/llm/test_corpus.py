"""Operations on whole corpora against brute force, exact laws and round trips."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from logweave.llm import decontamination, mixing, near_duplicates, sharding, tokens
from logweave.session import work_dir

VOCABULARY = [f"w{i}" for i in range(3000)]


def prose(rng, n):
    return rng.choices(VOCABULARY, k=n)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return words


def near_copies(seed=4):
    """Texts in groups around a base each, with none to many edits, and texts on their own."""
    rng, texts = random.Random(seed), []
    for _ in range(12):
        base = prose(rng, rng.randint(60, 200))
        texts += [" ".join(edited(rng, base, rng.randint(0, 8))) for _ in range(12)]
    return texts + [" ".join(prose(rng, rng.randint(1, 90))) for _ in range(60)]


def brute_groups(texts, width):
    words = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set() for w in words]
    root = list(range(len(texts)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(texts))], [len(s) for s in sets]


@pytest.mark.parametrize("small_blocks", [False, True])
def test_near_duplicates_equal_brute_force(docs, monkeypatch, small_blocks):
    if small_blocks:  # every bucket and group is split into parts
        monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", 3)
        monkeypatch.setattr(near_duplicates, "GROUP_BLOCK", 700)
    texts = [*near_copies(), None, "", " \n", "Two Words", "two  words", "a" * 200_000]
    groups, sizes = brute_groups(texts, 4)
    found = {r["doc_id"]: r for r in near_duplicates.group_documents(docs(enumerate(texts))).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == groups
    assert [found[i]["n_shingles"] for i in range(len(texts))] == sizes


def test_one_row_of_each_group_stays(docs):
    rows = [(1, "a b c d e f g"), (1, "a b c d e f g"), (2, "A b c d e f g"), (None, "x y z"), (None, "x y z"), (7, None), (8, "")]
    kept = near_duplicates.without_near_duplicates(docs(rows))
    assert sorted(kept.select("doc_id", "text").collect(), key=str) == sorted([(1, rows[0][1]), (None, "x y z"), (7, None), (8, "")], key=str)
    assert near_duplicates.without_near_duplicates(docs([])).count() == 0


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 1 << 64, 4000, dtype=np.uint64)
    for shared, expected in ((1000, True), (900, True), (600, False), (0, False)):
        a, b = pool[:1000], pool[1000 - shared : 2000 - shared]
        args = [x for s in (a, b) for x in (near_duplicates.sketch(s)[None], np.array([len(s)]))]
        assert near_duplicates.may_be_similar(*args)[0] == expected
    both = np.maximum(near_duplicates.sketch(pool[:50]), near_duplicates.sketch(pool[50:99]))
    assert (both == near_duplicates.sketch(pool[:99])).all()


def test_benchmark_items_are_found(docs, spark):
    rng = random.Random(6)
    items = [prose(rng, n) for n in (12, 30, 60, 60, 4)]
    benchmark = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(items)), (9, None)], "item_id bigint, text string")
    inside = lambda words: " ".join(prose(rng, 40)) + " " + " ".join(words).upper() + ". " + " ".join(prose(rng, 200))
    one_edit = [*items[2][:30], "other", *items[2][31:]]
    half = items[3][:30]
    texts = [inside(items[0]), inside(items[1]), inside(one_edit), inside(half), inside([]), None, "", " ".join(items[1]), inside(items[4])]
    table = docs([*enumerate(texts), (20, texts[0])])
    clean = decontamination.without_leaks(table, benchmark)
    assert sorted(r["doc_id"] for r in clean.collect()) == [3, 4, 5, 6, 8] and clean.columns == table.columns
    leaks = {(r["item_id"], r["first_word"], r["n_words"], round(r["similarity"], 2)) for r in decontamination.find_leaks(table, benchmark).collect()}
    assert leaks == {(0, 40, 12, 1.0), (1, 40, 30, 1.0), (2, 40, 60, 0.84), (1, 0, 30, 1.0)}
    assert decontamination.without_leaks(docs([]), benchmark).count() == 0
    assert decontamination.without_leaks(table, benchmark.limit(0)).count() == len(texts) + 1


def test_similar_passages_are_found(docs, spark):
    """All windows of every text against all items, without fingerprints."""
    rng = random.Random(16)
    items = [prose(rng, rng.choice([8, 15, 40, 120, 300])) for _ in range(60)]
    texts = []
    for words in items * 3:
        some = edited(rng, words, rng.randint(0, max(1, len(words) // 40)))
        cut = rng.randint(0, len(words) // 20)
        texts.append(prose(rng, rng.randint(0, 30)) + some[cut:] + prose(rng, rng.randint(0, 30)))
    runs = lambda w: Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))

    def similar(text, words):
        own, n = runs(words), len(words)
        windows = (runs(text[i : i + n]) for i in range(max(1, len(text) - n + 1)))
        return any((own & w).total() >= 0.8 * (own | w).total() for w in windows)

    expected = {(i, i % 60) for i, text in enumerate(texts) if similar(text, items[i % 60])}
    table = docs((i, " ".join(text)) for i, text in enumerate(texts))
    keys = {r["key"]: r["doc_id"] for r in table.selectExpr("doc_id", "xxhash64(text) as key").collect()}
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    found = {(keys[r["text_key"]], r["item_id"]) for r in decontamination.find_leaks(table, benchmark).collect()}
    assert len(expected) > 100 and found <= expected and len(found) >= 0.97 * len(expected)


def test_shards_are_contiguous_and_even(docs, spark, tmp_path):
    rng = random.Random(7)
    rows = [(i, "é" * rng.randint(0, 60)) for i in range(2000)] + [(None, None), (5, "x"), (5, "x")]
    found = sharding.assign_shards(docs(rows), 7).collect()
    assert sum(r["size"] for r in found) == sum(len((t or "").encode()) + 8 for _, t in rows)
    for shard in range(7):
        own = [r for r in found if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(r["size"] for r in found) / 7) <= 130
    order = [r["doc_id"] or -1 for r in sorted(found, key=lambda r: (r["shard"], r["slot"]))]
    assert order == sorted(order)
    assert sharding.assign_shards(docs([])).count() == 0
    clashing = docs([(1, "a", "keep", "me", 3)], "doc_id bigint, text string, shard string, size string, slot bigint")
    sharding.write_shards(clashing, str(tmp_path / "out"), 3)
    (back,) = spark.read.parquet(str(tmp_path / "out")).collect()
    assert back["carried"]["shard"] == "keep" and back["slot"] == 0


def test_mix_meets_its_targets(docs):
    rng = random.Random(8)
    count = {"a": 900, "b": 300, None: 60, "c": 30}
    rows = [(i, " ".join(prose(rng, rng.randint(1, 30))), None, s) for i, s in enumerate(s for s, n in count.items() for _ in range(n))]
    table = docs([*rows, (9000, None, None, "a"), (9001, "", None, "empty")])
    found = mixing.with_mix(table, "mix", shards=5).collect()
    total = sum(r["mix"]["size"] for r in found)
    assert sum({r["source"]: r["mix"]["target"] for r in found}.values()) == pytest.approx(total)
    for source in count:
        own = [r["mix"] for r in found if r["source"] == source]
        assert abs(sum(m["size"] * len(m["shards"]) for m in own) - own[0]["target"]) <= 30
        assert own[0]["target"] <= 3 * own[0]["source_size"] + 1e-6 and max(len(m["shards"]) for m in own) <= 3
    shards = [sum(r["mix"]["size"] for r in found for s in r["mix"]["shards"] if s == shard) for shard in range(5)]
    assert max(shards) < 1.2 * min(shards)
    again = mixing.with_mix(table.repartition(7), "mix", shards=5).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    mixed = mixing.mixed_corpus(table)
    assert mixed.columns == [*table.columns, *mixing.ORDER] and mixed.count() == sum(len(r["mix"]["shards"]) for r in found)
    assert mixing.mixed_corpus(docs([])).count() == 0
    clashing = docs([(1, "a b", None, "s", 7)], "doc_id bigint, text string, `_plan` string, source string, `shard.place` int")
    assert [r["shard.place"] for r in mixing.mixed_corpus(clashing).collect()] == [7]


def test_blocks_are_dealt_exactly(spark):
    quotas = spark.createDataFrame([(0, 500), (1, 77), (2, 1)], "source_no int, blocks bigint")
    dealt = mixing.split_blocks(quotas, 6).collect()
    for source, blocks in ((0, 500), (1, 77), (2, 1)):
        assert sum(r["blocks"] for r in dealt if r["source_no"] == source) == blocks
    loads = [sum(r["blocks"] for r in dealt if r["shard"] == shard) for shard in range(6)]
    assert max(loads) - min(loads) <= 2


def test_codes_round_trip():
    rng = np.random.default_rng(9)
    for ids in (rng.integers(0, 49_408, 5000), rng.integers(0, 1 << 32, 1500), np.arange(3), np.zeros(0, int)):
        levels = tokens.encode(np.asarray(ids))
        assert tokens.decode(levels).tolist() == ids.tolist()
        assert [tokens.token(levels, i) for i in range(0, len(ids), 7)] == ids[::7].tolist()


def test_token_files_hold_what_the_tokenizer_says(docs, spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER)
    odd = "ÇA va—óK ª µ İstanbul ΣΑΣ. it's 42,000 <|endoftext|> a\x1cb  c \n\te ß, Ø. ... ,. naïve, é 日本語 😀x"
    rows = [(5, "Some words."), (3, odd), (None, None), (4, ""), (7, "again and again " * 3000), (5, "Some words.")]
    path = work_dir(spark, "token-test")
    tokens.write_tokens(docs(rows), path, file, segment_tokens=100)
    found = sorted(tokens.read_tokens(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, 3, 4, 5, 5, 7]
    library, texts, at = Tokenizer.from_file(file), dict(rows), 0
    for row in found:
        ids = [*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 1]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (at, ids)
        at += len(ids)
    assert tokens.read_token(spark, path, found[3]["start"]) == np.frombuffer(found[3]["ids"], "<u4")[0]
    with pytest.raises(IndexError):
        tokens.read_token(spark, path, at)
    table = tokens.token_table(docs(rows[:1])).collect()
    assert table[0]["ids_crc32"] == zlib.crc32(found[3]["ids"])
    assert tokens.token_table(docs([])).count() == 0


def test_encoder_memory_is_bounded():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER), encoding="utf-8") as file:
        ids_of = tokens.word_encoder(file.read(), most_bytes=200_000)
    library, rng = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER)), random.Random(10)
    (words,) = (c.cell_contents for c in ids_of.__closure__ if isinstance(c.cell_contents, tokens.Words))
    texts = [" ".join("".join(rng.choices("aBcdeÉß.,!?<|'1日", k=rng.randint(1, 7))) for _ in range(300)) for _ in range(60)]
    for text in [*texts, "x" * 100_000, "<|endoftext|> A <|ENDOFTEXT|> Isn't it's I'M", "文字" * 5000]:
        assert ids_of(text).tolist() == library.encode(text, add_special_tokens=False).ids
        assert sum(4 * len(w) + len(code) + tokens.ENTRY_BYTES for half in (words, words.older) for w, code in half.items()) <= 210_000
