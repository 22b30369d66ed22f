from collections import Counter, defaultdict
from datetime import datetime, timedelta

from logweave.plans.analysis import ruled_events
from logweave.plans.message_summaries import message_summary_by_range, messages_by_range, read_summaries, store_summaries
from tables_dir import data_dir


def check(found, per_day):
    """Compare the rows with exact counts per day and message."""
    rows = defaultdict(list)
    for r in found:
        rows[r.days, r.last_day].append(r)
    assert set(rows) == {(n, day) for day in per_day for n in (1, 7, 28)}
    for (n, last), top in rows.items():
        exact = sum((per_day.get(last - timedelta(days=back), Counter()) for back in range(n)), Counter())
        total, counts = exact.total(), sorted(exact.values(), reverse=True)
        top.sort(key=lambda r: r.rank)
        assert [r.rank for r in top] == list(range(1, min(12, len(exact)) + 1))
        assert [r.est_count for r in top] == sorted((r.est_count for r in top), reverse=True)
        for r in top:
            assert r.events == total and abs(r.est_distinct - len(exact)) <= 0.05 * len(exact)
            assert exact[r.masked] <= r.est_count <= exact[r.masked] + 0.001 * total
        needed = {m for m, c in exact.items() if len(counts) < 12 or c > counts[11] + 0.001 * total}
        assert needed <= {r.masked for r in top}


def test_ranges_equal_a_recount(spark, tmp_path):
    folder = data_dir("sf0.01")
    per_day = defaultdict(Counter)
    for e in ruled_events(spark, folder, keep_masked=True).where("not ignored and timestamp is not null").collect():
        per_day[e.timestamp.date()][e.masked] += 1
    check(message_summary_by_range(spark, folder, str(tmp_path)).collect(), per_day)


def test_more_messages_than_a_summary_tracks(spark, tmp_path):
    # Made-up events of two days: 30,000 messages that occur once or twice, and a few frequent ones.
    per_day = {}
    for day in (1, 3):
        at = datetime(2025, 9, day, 12)
        texts = [f"rare {i % 20_000} of {day}" for i in range(30_000)] + [f"frequent {i % (i % 17 + 1)}" for i in range(9000)]
        per_day[at.date()] = Counter(texts)
        events = spark.createDataFrame([(at, t, False) for t in texts], "timestamp timestamp, masked string, ignored boolean")
        for _ in range(2):  # a second run for a day replaces the first
            store_summaries(events, str(tmp_path))
    check(messages_by_range(read_summaries(spark, str(tmp_path))).collect(), per_day)
