import bisect
from collections import defaultdict
from tables_dir import data_dir
from logweave.plans.insights import approx_ingest_lag_quantiles
from logweave.sources.tables import read_table


def test_tag_counts_recount(spark):
    from brute import apply_rules as brute_apply
    from logweave.plans.insights import tag_counts
    from logweave.plans.rule_jobs import templated_events

    d = data_dir("sf0.01")
    dicts = [r.asDict() for r in read_table(spark, d, "log_rules").orderBy("rule_no").collect()]
    events, active = defaultdict(int), defaultdict(int)
    for e in templated_events(spark, d).select("level", "logger", "message", "stack_trace", "template_id").collect():
        _, tags, ignored = brute_apply(e.asDict(), dicts)
        for t in set(tags):
            events[t] += 1
            active[t] += 0 if ignored else 1
    got = {r.tag: (r.events, r.active) for r in tag_counts(spark, d).collect()}
    assert got == {t: (events[t], active[t]) for t in events}


def test_anomaly_scores_recount(spark):
    import math

    from logweave.plans.insights import anomaly_scores, hourly_counts
    from logweave.plans.analysis import events_table

    series = hourly_counts(events_table(spark, data_dir("sf0.01"))).cache()
    rows = series.collect()
    hour = lambda ts: int(ts.timestamp() // 3600)
    counts = {(r.template_id, hour(r.hour)): r["count"] for r in rows}
    first = min(hour(r.hour) for r in rows)
    for r in anomaly_scores(series).collect():
        h = hour(r.hour)
        prev = [counts.get((r.template_id, x), 0) for x in range(max(first, h - 24), h)]
        if not prev:
            assert r.baseline_mean is None and r.z is None
            continue
        mean = sum(prev) / len(prev)
        std = math.sqrt(sum((c - mean) ** 2 for c in prev) / len(prev))
        assert abs(r.baseline_mean - mean) < 1e-9 and abs(r.baseline_std - std) < 1e-9
        if std == 0:
            assert r.z is None
        else:
            assert abs(r.z - (r["count"] - mean) / std) < 1e-6
