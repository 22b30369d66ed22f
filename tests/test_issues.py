from collections import Counter
from datetime import datetime

from tables_dir import data_dir
from logweave.plans import investigation, issues, rule_jobs
from logweave.sources.tables import SCHEMAS

ARRIVED = datetime(2025, 9, 3, 5, 0)


def test_root_cause_is_the_last_one(spark):
    # Made-up traces.
    traces = [
        "a.OuterException: x\n\tat a.B.c(B.java:1)\nCaused by: a.InnerError2: y\n\tat a.D.e(D.java:7)\n\tat a.F.g(F.java:8)",
        "a.PlainException",
        "no throwable here\n\tat a.B.c(B.java:1)",
        None,
    ]
    events = spark.createDataFrame([(t,) for t in traces], "stack_trace string")
    got = {(r.throwable, r.location) for r in issues.root_causes(events).collect()}
    assert got == {("a.InnerError2", "a.D.e"), ("a.PlainException", "")}


def test_rule_counts_per_file_add_up(spark):
    folder = data_dir("sf0.001")
    per_file = rule_jobs.rule_coverage_by_source(spark, folder).collect()
    total = {r.rule_no: (r.matched, r.acted) for r in rule_jobs.rule_hit_counts(spark, folder).collect()}
    matched, changed = Counter(), Counter()
    for r in per_file:
        assert r.changed <= r.matched
        matched[r.rule_no] += r.matched
        changed[r.rule_no] += r.changed
    assert {rule: (matched[rule], changed[rule]) for rule in total} == total
    assert len(per_file) == len(total) * len({r.source for r in per_file})


def test_issues_are_ranked_without_gaps(spark):
    ranked = sorted(issues.issue_priorities(spark, data_dir("sf0.001")).collect())
    assert [r.priority for r in ranked] == list(range(1, len(ranked) + 1))
    keys = [(r.fatal == 0, -r.incidents, -r.fatal - r.warnings, r.template_id) for r in ranked]
    assert ranked and keys == sorted(keys)


def syslog(spark, *lines):
    rows = [("web-1/var/log/syslog", i, line, ARRIVED) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows + rows[:1], SCHEMAS["syslog_lines"])


def test_failed_logins_count_in_any_date_form(spark):
    rows = syslog(
        spark,
        "2025-09-03T04:05:06Z web-1 sshd[7]: Failed password for root",
        "Sep  3 04:05:06 web-1 sshd[7]: Failed password for root",
        "2025-09-03T04:05:06Z web-1 sshd[7]: Accepted password for root",
    )
    got = sorted((r.kind, r.timestamp) for r in investigation.syslog_signals(rows).collect())
    assert got == [("failed_login", datetime(2025, 9, 3, 4, 5, 6)), ("failed_login", ARRIVED)]


def test_templates_of_unlike_texts_are_mapped_by_their_own_text(spark):
    def run(*texts):
        return spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "source string, line_start bigint, masked string")

    old = run("User alice logged in", "User bob logged in", "Disk full", "gone for good now")
    new = run("Disk full", "User carol logged in", "User dave logged in")
    got = {r.old_template: (r.new_template, r.share) for r in investigation.template_drift(old, new).collect()}
    assert got == {"User <*> logged in": ("User <*> logged in", 0.0), "Disk full": ("Disk full", 1.0), "gone for good now": (None, 0.0)}
