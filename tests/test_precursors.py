import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import permutations

from logweave.plans.precursors import CONTROL_S, LEAD_S, frequent_sequences

START = datetime(2025, 9, 3, tzinfo=timezone.utc)
SCHEMA = "source string, line_start bigint, timestamp timestamp, level string, ignored boolean, template_id bigint"


def held_by(events, source, since, until):
    """All sequences of one to three different templates that a span of a file holds, by trying them."""
    span = sorted((at, line, t) for s, line, at, _, ignored, t in events if s == source and at and not ignored and since <= at < until)
    order = [t for *_, t in span]
    found = set()
    for n in (1, 2, 3):
        for sequence in permutations(set(order), n):
            rest = iter(order)
            if all(t in rest for t in sequence):
                found.add(sequence)
    return found


def test_sequences_equal_a_recount(spark):
    # Made-up events: template 9 is fatal and often follows 1, 2, 3.
    rng = random.Random(5)
    events = []
    for source in ("a", "b"):
        second = 0
        while len(events) < 150 * (1 + (source == "b")):
            second += rng.choice([0, 20, 60, 900])
            for t in (1, 2, 3, 9) if rng.random() < 0.2 else (rng.randrange(10),):
                second += rng.choice([0, 5])
                at = START + timedelta(seconds=second) if rng.random() < 0.95 else None
                events.append((source, len(events), at, "SEVERE" if t >= 8 else "INFO", rng.random() < 0.1, t))
    anchors, held, control = Counter(), defaultdict(Counter), defaultdict(Counter)
    for source, _, at, level, ignored, t in events:
        if at and level == "SEVERE" and not ignored:
            anchors[t] += 1
            for counts, back in ((held, 0), (control, CONTROL_S)):
                end = at - timedelta(seconds=back)
                counts[t].update(held_by(events, source, end - timedelta(seconds=LEAD_S), end))
    want = {
        (t, s, anchors[t], n, control[t][s]) for t in held for s, n in held[t].items() if n >= 2 and 5 * n >= anchors[t]
    }
    found = frequent_sequences(spark.createDataFrame(events, SCHEMA)).collect()
    got = {(r.fatal_template_id, tuple(r.sequence), r.anchors, r.held, r.control) for r in found}
    assert len(found) == len(want) and got == want
    assert any(s == (1, 2, 3) for _, s, *_ in want)


def test_no_fatal_events(spark):
    assert frequent_sequences(spark.createDataFrame([], SCHEMA)).count() == 0
