"""Operations on single texts against plain versions of their rules."""

import hashlib
import random
import re
import time
from collections import Counter

import pytest

from logweave.llm import language, licenses, personal_data, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("text", ["", " \n ", "a b c a b c a b c x", "a b c\x1cd\n\nsame\nsame\n$ # $", "x " * 5000, None])
def test_rule_counts(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    expected = (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)
    )
    assert quality.count_rules()(text)[:5] == expected


def test_anomalous_documents_are_rejected(spark, docs):
    rng = random.Random(1)
    prose = lambda mark: " ".join(rng.choice("abcdefgh") * rng.randint(2, 9) + str(i) + mark for i in range(80))
    good, bad = [(i, prose("")) for i in range(300)], [(i, prose("###")) for i in range(300, 320)]
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 320, 2)], "doc_id bigint, quality int")
    judged = rows(quality.judge_documents(docs([*good, *bad, (900, None), (901, "short")]), labels))
    assert [judged[i]["kept"] for i in range(320)] == [True] * 300 + [False] * 20
    assert judged[900]["base_failed"] and judged[901]["base_failed"] and not judged[900]["kept"]
    unlabelled = quality.judge_documents(docs(good[:5]), labels.limit(0))
    assert unlabelled.where("kept").count() == 5
    assert quality.judge_documents(docs([]), labels).count() == 0


def test_rare_junk_calibrates_a_rule(spark):
    rows = [(i, [1.0 if i < 20 else 5.0, float(i % 7)]) for i in range(4000)]
    scored = spark.createDataFrame(rows, "doc_id bigint, paths array<double>")
    labels = spark.createDataFrame([(i, int(i >= 20)) for i in range(4000)], "doc_id bigint, quality int")
    first, second = quality.calibrate(scored, labels, 2)
    assert 1 < first < 5 and second == 0


#: Addresses and numbers below are made up for the test.
PERSONAL = [
    "a.b@c.de,x@y, @z.com p@q.r.s@t.uv",
    "1.2.3.4.5.6.7.8 and 300.1.1.1 or 10.0.0.255.",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 79927398713",
    "call +1 (234) 555-0199 or +12 or +49 30 123456-78+1 234 567 890",
    "é" * 40 + " me@host.org 1..2.3.4 " + "9" * 5000,
    "", None,
]


def plain_spans(text):
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    ]
    found = []
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            doubled = sum(d if i % 2 == 0 else (2 * d) // 10 + (2 * d) % 10 for i, d in enumerate(reversed(digits)))
            valid = [
                True,
                kind == 1 and all(int(part) <= 255 for part in m[0].split(".")),
                12 <= len(digits) <= 19 and doubled % 10 == 0,
                9 <= len(digits) <= 15,
            ][kind]
            found += [(m.start(), kind, m.end())] if valid else []
    return sorted(found)


@pytest.mark.parametrize("text", PERSONAL)
def test_personal_data_equals_the_patterns(text):
    expected = personal_data.joined(plain_spans(text or ""))
    assert personal_data.report_spans()(text)[4] == hashlib.sha256(expected.encode()).hexdigest()


def test_identifiers_and_redaction(docs):
    text = 'see ftp://ann:pw@files.example/x token = "9f8e7d6c5b4a" or account of nobody'  # made up for the test
    (row,) = personal_data.redact_personal_data(docs([(1, text)])).collect()
    assert row["text"] == 'see ftp://ann:<email>/x token = "<account>" or account of nobody' or "<login>" in row["text"]
    assert "9f8e7d6c5b4a" not in row["text"] and "account of nobody" in row["text"]


#: Identifiers below are made up for the test or published as examples.
@pytest.mark.parametrize(
    ("text", "hidden"),
    [
        ("IBAN DE89 3704 0044 0532 0130 00 and more", "IBAN <account> and more"),
        ("iban: GB82 WEST 1234 5698 7654 32.", "iban: <account>."),
        ("IBAN DE88 3704 0044 0532 0130 00", "IBAN DE88 3704 0044 0532 0130 00"),
        ("İ API key: 9f8e7d6c5b4a", "İ API key: <account>"),
        ("Tax ID: 12-3456789", "Tax ID: <account>"),
        ("Social Security number 123-45-6789", "Social Security number <account>"),
        ("Account No. 1234 5678 90, closed", "Account No. <account>, closed"),
    ],
)
def test_written_forms_of_identifiers(text, hidden):
    assert personal_data.hide_spans()(text) == (hidden,)


def test_language_of_held_out_texts(spark, docs):
    rng = random.Random(2)
    vocabulary = {"aa": ["lorem", "ipsum", "dolor", "amet"], "bb": ["żółw", "gęś", "jaźń", "łódź"]}
    made = [(i, " ".join(rng.choices(vocabulary[lang], k=12)), lang) for i in range(80) for lang in [("aa", "bb")[i % 2]]]
    table = docs(made)
    model = language.learn_languages(table.where("doc_id < 60"))
    odd = docs([(900, None), (901, ""), (902, "12 !? 34 ½²"), (903, "dolor")])
    found = rows(table.union(odd).select("doc_id", "text", language.predicted_language(spark, model).alias("l")))
    assert all(found[i]["l"]["lang"] == ("aa", "bb")[i % 2] for i in range(60, 80))
    assert [found[i]["l"]["lang"] for i in range(900, 904)] == ["und", "und", "und", "aa"]
    kept = language.identified(table.union(odd))
    assert kept.columns == table.columns and kept.where("doc_id >= 900").count() <= 1 and kept.where("doc_id < 80").count() == 80


def test_long_texts_are_scored_whole(spark, docs):
    model = language.learn_languages(docs([(1, "aaa " * 50, "x"), (2, "bbb " * 50, "y")]))
    text = "aaa " * 200_000 + "bbb " * 300_000
    (row,) = docs([(1, text)]).select(language.predicted_language(spark, model).alias("l")).collect()
    assert row["l"]["lang"] == "y"


@pytest.mark.parametrize(
    ("text", "labels", "exact"),
    [
        ("Under the MIT-License, or CC  BY-NC; the mit license!", "cc-by,mit", 3),
        ("GNU Generel Public License v2", "gpl", 0),
        ("permission is hereby granted, free of charg", "mit", 0),
        ("summit license, admit licenses", "", 0),
        ("", "", 0),
        (None, "", 0),
    ],
)
def test_licence_notices(text, labels, exact):
    found = licenses.report_notices()(text)
    assert (found[5], found[1]) == (labels, exact)
    assert found[0] == len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))


def test_spans_and_notices_take_linear_time():
    pair = 'token="9f8e7d6c5b4a" me@host.org mit license '  # made up for the test
    spans, notices = personal_data.find_spans(), licenses.find_notices()
    times = []
    for n in (4000, 32_000):
        began = time.process_time()
        assert len(spans(pair * n)) == 2 * n
        n_words, found = notices(pair * n)
        assert len(found) == n and found[-1][:2] == (n_words - 2, "mit license")
        times.append(time.process_time() - began)
    assert times[1] < 24 * times[0]
