"""Licence notices in texts, also misspelt ones.

A notice with up to k errors, cut into k + 1 pieces, has at least one piece
without an error. So an Aho-Corasick automaton looks for the pieces, and only
around those does the regex library search for the whole notice with bounded
errors.
"""

import ahocorasick
import regex
from pyspark.sql import DataFrame, SparkSession

from logweave.llm.corpus import map_texts, read_documents

#: Phrases whose every place is counted, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Longer notices, which may be misspelt.
NOTICES = PHRASES | {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "released into the public domain": "public-domain",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "all rights reserved": "reserved",
}
#: One error is allowed for this many characters of a notice.
CHARS_PER_ERROR = 11

#: For bytes: upper-case letters become lower, other ASCII that is no letter or digit becomes a space.
WORDS_ONLY = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


def cut(notice: str, errors: int) -> list[tuple[int, str]]:
    """``errors`` + 1 pieces of near-equal length, with their places."""
    at = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
    return [(start, notice[start:end]) for start, end in zip(at, at[1:])]


def find_notices():
    """The function that reads one text and lists its notices.

    It returns the number of words and a list of (first word, notice, number
    of errors), in order. A notice begins and ends with whole words.
    """
    seeds, patterns = {}, {}
    for notice in NOTICES:
        errors = len(notice) // CHARS_PER_ERROR
        patterns[notice] = errors, regex.compile(rf"(?b)(?<= )(?:{notice}){{e<={errors}}}(?= )")
        for start, piece in cut(notice, errors):
            seeds.setdefault(piece, []).append((notice, start))
    pieces = ahocorasick.Automaton()
    for piece, owners in seeds.items():
        pieces.add_word(piece, (len(piece), owners))
    pieces.make_automaton()

    def find(text: str | None) -> tuple[int, list[tuple[int, str, int]]]:
        words = (text or "").encode("utf-8", "surrogatepass").translate(WORDS_ONLY).split()
        line = f" {b' '.join(words).decode('utf-8', 'replace')} "
        found: dict[tuple[int, str], int] = {}
        tried: dict[str, int] = {}
        for last, (length, owners) in pieces.iter(line):
            for notice, offset in owners:
                errors, pattern = patterns[notice]
                start = last - length + 1 - offset
                if line.startswith(notice, start) and line[start - 1] == " " == line[start + len(notice)]:
                    found[start, notice] = 0
                elif errors and start > tried.get(notice, -1):
                    tried[notice] = start + errors  # the next piece of the same place shows the same notice
                    near = pattern.search(line, max(0, start - errors - 1), start + len(notice) + errors + 1)
                    if near and sum(near.fuzzy_counts):
                        found.setdefault((near.start(), notice), sum(near.fuzzy_counts))
        placed, word, counted = [], -1, 0
        for (at, notice), errors in sorted(found.items()):
            word, counted = word + line.count(" ", counted, at), at
            placed.append((word, notice, errors))
        return len(words), placed

    return find


def report_notices():
    find = find_notices()

    def report(text: str | None) -> tuple:
        n_words, found = find(text)
        exact = [(at, PHRASES[notice]) for at, notice, errors in found if notice in PHRASES and not errors]
        labels = lambda names: ",".join(sorted(set(names)))
        score = max((1 - errors / len(notice) for _, notice, errors in found), default=0.0)
        places = [f"{NOTICES[notice]}:{at}:{errors}" for at, notice, errors in found]
        return (
            n_words,
            len(exact),
            min((at for at, _ in exact), default=None),
            max((at for at, _ in exact), default=None),
            labels(label for _, label in exact),
            labels(NOTICES[notice] for _, notice, _ in found),
            score,
            ",".join(places),
        )

    return report


def find_licenses(docs: DataFrame) -> DataFrame:
    """Words, notices and labels per row of ``docs``; ``spans`` lists label:word:errors.

    A null or empty text has no words and no labels. Very long texts are read
    whole, in time that grows with their length. An empty table gives no rows.
    """
    fields = (
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double, spans string"
    )
    return map_texts(docs, report_notices, fields)


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return find_licenses(read_documents(spark, tables_dir))
