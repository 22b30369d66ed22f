from tables_dir import data_dir
from logweave.plans.analysis import load, parsed_events
from logweave.plans.investigation import template_drift


def test_drift_of_identical_runs_is_identity(spark):
    ev = parsed_events(load(spark, data_dir("sf0.001"), "ci_log_lines"))
    rows = template_drift(ev, ev).collect()
    assert rows
    assert all(r.old_template_id == r.new_template_id and r.share == 1.0 and r.old_template == r.new_template for r in rows)
