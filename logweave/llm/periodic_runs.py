"""Passages that repeat a phrase over and over, and texts without the repeats.

A run is a stretch of words in which each word equals the one ``period`` words
before, as in boilerplate that a crawler or a model wrote many times in a row.
One pass over the words follows the diagonals of a text compared with itself:
an earlier occurrence ``period`` words back lengthens the match at that lag, and
a match that ends long enough is a run.

Of a word's earlier occurrences few can matter. In a run of at least three
periods, the nearest earlier place that agrees in ``width`` words, a whole
period or more, is exactly one period back. So a word takes part at a lag only
if the nearest match of a window of 1, 2, 4, ... words lies there, and windows
that occur once are not looked at again. This leaves no run out and keeps the
time near linear, for very long texts and for a single word repeated throughout.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.corpus import map_texts

#: A run has at least this many words, and this many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3

FIELDS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, strongest int, text string"


def split_words(text: str) -> list[str]:
    for space in "\t\n\v\f\r":
        text = text.replace(space, " ")
    return [word for word in text.split(" ") if word]


def nearest_matches(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(width, places, lags): places whose ``width`` words occurred last ``lag`` words before, width / 2 < lag <= width."""
    numbers: dict[str, int] = {}
    names, width = np.array([numbers.setdefault(word, len(numbers)) for word in words]), 1
    while LEAST_PERIODS * (width // 2 + 1) <= len(words):
        places = np.flatnonzero(names >= 0)
        order = places[np.argsort(names[places], kind="stable")]
        new = np.r_[True, names[order[1:]] != names[order[:-1]]][: len(order)]
        later, earlier = order[1:][~new[1:]], order[:-1][~new[1:]]
        if not len(later):
            return
        lags = later - earlier
        fits = (lags > width // 2) & (lags <= width)
        yield width, later[fits], lags[fits]
        # A window of twice the width is named by its halves; a half that occurs once rules it out.
        ranks = np.full(len(names), -1)
        ranks[order] = np.cumsum(new)
        once = np.ones(len(names), bool)
        once[later] = once[earlier] = False
        ranks[once] = -1
        first, second = ranks[:-width], ranks[width:]
        names = np.where((first >= 0) & (second >= 0), first * (len(words) + 1) + second, -1)
        width *= 2


def find_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    The period is the smallest one, and no run can be extended by a word on either side.
    """
    runs = []
    for width, places, lags in nearest_matches(words):
        active: dict[int, tuple[int, int]] = {}

        def end(lag: int, first: int, last: int) -> None:
            start, length = first - lag, last + width - first + lag
            if length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                runs.append((start, length, lag))

        order = np.argsort(places)
        for place, lag in zip(places[order].tolist(), lags[order].tolist()):
            first, last = active.get(lag, (place, place - 1))
            if last != place - 1:
                end(lag, first, last)
                first = place
            active[lag] = first, place
        for lag, (first, last) in active.items():
            end(lag, first, last)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def read_runs():
    """The function that gives a text's runs, the place of the strongest among them, and the text without repeats."""

    def of(text: str | None) -> tuple:
        words = split_words(text or "")
        runs = find_runs(words)
        if not runs:
            return [], None, text and " ".join(words)
        repeats = np.zeros(len(words), bool)
        for start, length, period in runs:
            repeats[start + period : start + length] = True
        strongest = max(range(len(runs)), key=lambda i: (Fraction(*runs[i][1:]), -runs[i][0], -runs[i][2]))
        fields = [dict(zip(("start", "length", "period"), run)) for run in runs]
        return fields, strongest, " ".join(word for word, gone in zip(words, repeats.tolist()) if not gone)

    return of


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs, strongest and text, per row of ``docs``.

    ``runs`` lists start, length and period in words; ``strongest`` is the place
    in it (from 0) of the run with most periods, then of the earliest. ``text``
    keeps the first period of each run and drops the rest, with one space between
    words. Empty texts and texts of white space have no runs; a null text stays
    null. Rows that repeat are handled one by one, other columns are not read.
    """
    return map_texts(docs, read_runs, FIELDS)


def report_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: how many runs, the strongest one, and digests of all runs and of the text without repeats."""
    found = collapse_runs(docs).withColumn("_top", F.get("runs", "strongest"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "_top.start",
        "_top.length",
        "_top.period",
        F.expr("1000 * _top.length div _top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"),
    )
