"""How far apart the clocks are that stamp two logs of the same host.

Events that leave an entry in both logs do so at a steady distance, while
unrelated entries meet at any distance. So every two entries within reach vote
for the time between them, and the votes peak at the difference of the clocks.

Entries are reduced to the slots of half a second that hold any. A task takes a
host's slots of some hours and counts the votes for all distances at once by a
Fourier transform, so its work is bounded however many entries a burst has.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.timestamps import epoch_us
from logweave.session import ship_by_value

SLOT_US = 500_000
#: Slots of the first log that one task compares at a time: nine hours.
SPAN = 1 << 16
#: The largest difference that is looked for.
REACH_S = 600


def occupied_slots(entries: DataFrame) -> DataFrame:
    """The distinct (host, slot) of rows (host, at); rows without a host or time are left out."""
    slot = F.floor(epoch_us(F.col("at")) / SLOT_US)
    return entries.where("host is not null and at is not null").select("host", slot.alias("slot")).distinct()


def count_votes(reach: int):
    """The function that gives, per distance in slots, how many slots of the two logs lie so far apart."""

    def of(key: tuple, first: pd.DataFrame, second: pd.DataFrame) -> pd.DataFrame:
        start = key[1] * SPAN
        size = 2 * SPAN  # longer than a span and its reach on both sides, so no distance wraps around
        here, there = np.zeros(size), np.zeros(size)
        here[first["slot"] - start] = 1
        there[second["slot"] - start + reach] = 1
        votes = np.fft.irfft(np.fft.rfft(there) * np.conj(np.fft.rfft(here)), size)[: 2 * reach + 1]
        votes = np.rint(votes).astype(np.int64)
        found = np.flatnonzero(votes)
        hosts = np.full(len(found), key[0], object)
        return pd.DataFrame({"host": pd.Series(hosts, dtype=object), "distance": found - reach, "votes": votes[found]})

    return of


def clock_offsets(first: DataFrame, second: DataFrame, reach_s: int = REACH_S) -> DataFrame:
    """host, offset_seconds and votes for every host whose entries of both logs come within ``reach_s`` seconds.

    Both inputs have the columns host and at. The offset is the second log's
    clock minus the first one's, to half a second; of equal peaks the smallest
    difference counts. Few votes mean a weak answer.
    """
    reach = reach_s * 1_000_000 // SLOT_US
    if not 0 < 2 * reach < SPAN:
        raise ValueError(f"reach_s must be positive and below {SPAN * SLOT_US // 2_000_000}")
    ship_by_value(__name__)
    span = lambda slot: F.floor(slot / SPAN)
    slot = F.col("slot")
    ours = occupied_slots(first).withColumn("span", span(slot))
    theirs = occupied_slots(second).withColumn("span", F.explode(F.sequence(span(slot - reach), span(slot + reach))))
    counted = ours.groupBy("host", "span").cogroup(theirs.groupBy("host", "span")).applyInPandas(
        count_votes(reach), "host string, distance bigint, votes bigint"
    )
    votes = counted.groupBy("host", "distance").agg(F.sum("votes").alias("votes"))
    return peaks(votes)


def peaks(votes: DataFrame) -> DataFrame:
    """Per host, the distance at which most votes lie within one second.

    Slots cut a steady distance in two neighbours, whose votes are added.
    """
    pairs = votes.select("host", "votes", F.explode(F.array(F.col("distance"), F.col("distance") - 1)).alias("distance"))
    summed = pairs.groupBy("host", "distance").agg(F.sum("votes").alias("votes"))
    best = F.max_by(F.struct("distance", "votes"), F.struct("votes", -F.abs("distance"), "distance"))
    seconds: Column = (F.col("best.distance") + 0.5) * (SLOT_US / 1e6)
    return summed.groupBy("host").agg(best.alias("best")).select(
        "host", seconds.alias("offset_seconds"), F.col("best.votes").alias("votes")
    )
