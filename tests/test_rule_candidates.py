from logweave.operators import analytics as A
from logweave.operators.rules import apply_rules, load_rules
from logweave.plans.analysis import events_table, load
from logweave.plans.rule_candidates import as_rules, propose_ignores
from logweave.session import stable
from tables_dir import data_dir


def test_proposals_silence_what_they_state(spark):
    folder = data_dir("sf0.01")
    events = stable(events_table(spark, folder))
    rules = load(spark, folder, "log_rules")
    proposals = stable(propose_ignores(events, load(spark, folder, "triage_labels")))
    added = as_rules(proposals, rules)
    assert added.schema == rules.schema
    found = proposals.collect()
    assert found and sorted(r.priority for r in found) == list(range(1, len(found) + 1))
    assert all(r.noise + r.actionable >= 10 and r.noise >= 4 * r.actionable for r in found)

    active = A.active(events)
    left = A.active(apply_rules(active, load_rules(added)))
    assert active.count() - left.count() == sum(r.silenced for r in found)


def test_the_latest_label_counts(spark):
    # Made-up events and labels: of template 1 all are noise, of template 2 a later label disagrees.
    events = spark.createDataFrame(
        [("f", i, "SEVERE" if i == 3 else "INFO", i == 25, 1 + i % 2, "t") for i in range(40)],
        "source string, line_start bigint, level string, ignored boolean, template_id bigint, template string",
    )
    labels = [("f", i, "noise", "2025-09-03") for i in range(30)] + [("f", i, "actionable", "2025-09-04") for i in range(1, 12, 2)]
    labels += [("f", 0, "noise", "2025-09-03"), ("elsewhere", 0, "actionable", "2025-09-05")]
    labels = spark.createDataFrame(labels, "source string, line_start bigint, label string, at string")
    found = propose_ignores(events, labels.selectExpr("source", "line_start", "label", "cast(at as timestamp) labeled_at"))
    assert [tuple(r) for r in found.collect()] == [(1, 1, "t", 15, 0, 20, 0)]
    assert as_rules(found.where("false"), spark.createDataFrame([], "rule_no int")).count() == 0
