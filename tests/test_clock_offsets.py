import random
from datetime import datetime, timedelta, timezone

import pytest

from logweave.plans.clock_offsets import clock_offsets

START = datetime(2025, 9, 3, tzinfo=timezone.utc)


def entries(spark, rows):
    return spark.createDataFrame([(h, s if s is None else START + timedelta(seconds=s)) for h, s in rows], "host string, at timestamp")


@pytest.mark.parametrize("shift", [-600, -61.5, 0, 7, 299.75])
def test_the_planted_difference_is_found(spark, shift):
    # Made-up entries over three days: bursts, others that never reach the second log, and unrelated ones there.
    rng = random.Random(int(shift))
    bursts = [rng.uniform(0, 3 * 86400) for _ in range(20)]
    ours = [b + rng.uniform(0, 90) for b in bursts for _ in range(15)]
    copied = [("a", s + shift + rng.uniform(0, 0.4)) for s in ours[::3]]
    noise = [("a", b + rng.uniform(0, 90)) for b in bursts for _ in range(10)]
    first = entries(spark, [("a", s) for s in ours] + [("only here", 5), (None, 5), ("a", None)])
    found = clock_offsets(first, entries(spark, copied + noise + [("only there", 5)])).collect()
    assert [r.host for r in found] == ["a"]
    assert abs(found[0].offset_seconds - shift) <= 1


def test_no_entries_and_wrong_reach(spark):
    none = entries(spark, [])
    assert clock_offsets(none, none).count() == 0
    with pytest.raises(ValueError):
        clock_offsets(none, none, reach_s=0)
