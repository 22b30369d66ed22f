from collections import defaultdict

from brute import LEADING_TYPE
from tables_dir import data_dir
from logweave.plans import insights
from logweave.plans.analysis import events_table

FATAL = ("SEVERE", "FATAL", "ERROR")


def test_template_summaries_recount(spark):
    d = data_dir("sf0.01")
    evs = events_table(spark, d).select("source", "line_start", "timestamp", "level", "message",
                                        "template_id", "ignored").collect()
    active = [e for e in evs if not e.ignored]

    per = defaultdict(list)
    for e in active:
        per[e.template_id].append(e)
    want_seen = {}
    for tid, es in per.items():
        ts = [e.timestamp for e in es if e.timestamp is not None]
        want_seen[tid] = (len(es), len({e.source for e in es}), min(ts) if ts else None, max(ts) if ts else None)
    got_seen = {r.template_id: (r["count"], r.sources, r.first_at, r.last_at)
                for r in insights.template_first_last_seen(spark, d).collect()}
    assert got_seen == want_seen

    want_rare = {tid: (len(es), min(es, key=lambda e: (e.source, e.line_start)).message)
                 for tid, es in per.items() if len(es) <= 3}
    got_rare = {r.template_id: (r["count"], r.example) for r in insights.rare_templates(spark, d).collect()}
    assert got_rare == want_rare

    by_source = defaultdict(lambda: defaultdict(list))
    for e in active:
        by_source[e.source][e.template_id].append(e.line_start)
    want_top = {}
    for source, tids in by_source.items():
        ranked = sorted(tids.items(), key=lambda kv: (-len(kv[1]), min(kv[1])))[:5]
        for rank, (tid, lines) in enumerate(ranked, 1):
            want_top[(source, rank)] = (tid, len(lines))
    got_top = {(r.source, r.rank): (r.template_id, r["count"])
               for r in insights.top_templates_per_source(spark, d).collect()}
    assert got_top == want_top

    fatal = defaultdict(list)
    for e in active:
        if e.level in FATAL:
            fatal[e.template_id].append(e)
    want_fatal = {tid: (len(es), len({e.source for e in es}), sorted({e.level for e in es})) for tid, es in fatal.items()}
    got_fatal = {r.template_id: (r.n_fatal, r.n_sources, list(r.levels))
                 for r in insights.fatal_events_by_template(spark, d).collect()}
    assert got_fatal == want_fatal


def test_types_and_first_days_recount(spark):
    from datetime import timezone

    d = data_dir("sf0.01")
    evs = events_table(spark, d).select("source", "timestamp", "level", "stack_trace", "template_id", "ignored").collect()
    types = defaultdict(list)
    for e in evs:
        if not e.ignored and (leading := LEADING_TYPE.match(e.stack_trace or "")):
            types[leading[1]].append(e)
    want = {t: (len(es), len({e.source for e in es}), sum(e.level in FATAL for e in es)) for t, es in types.items()}
    got = {r.throwable: (r.events, r.sources, r.fatal) for r in insights.exception_type_counts(spark, d).collect()}
    assert got == want

    firsts = {}
    for e in evs:
        if e.timestamp is not None and (e.template_id not in firsts or e.timestamp < firsts[e.template_id]):
            firsts[e.template_id] = e.timestamp
    day = lambda ts: ts.replace(tzinfo=timezone.utc).date()
    same_day = defaultdict(int)
    for e in evs:
        if e.timestamp is not None and day(e.timestamp) == day(firsts[e.template_id]):
            same_day[e.template_id] += 1
    got_days = {r.template_id: (r.day, r.first_at, r.events_that_day) for r in insights.new_templates_by_day(spark, d).collect()}
    assert got_days == {t: (day(ts), ts, same_day[t]) for t, ts in firsts.items()}
