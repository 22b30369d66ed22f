from collections import Counter, defaultdict

from logweave.plans.analysis import events_table
from logweave.plans.variable_values import variable_values
from logweave.session import stable
from tables_dir import data_dir

PLACEHOLDERS = ("<URL>", "<PATH>", "<IP>", "<#NUM>", "<HEX>", "<NUM>")


def test_values_equal_a_recount(spark):
    events = stable(events_table(spark, data_dir("sf0.001"), keep_extra=True))
    values, totals = defaultdict(Counter), Counter()
    for e in events.where("not ignored").collect():
        totals[e.template_id] += 1
        kinds, texts = e.template.split(), e.template_input.split()
        assert len(kinds) == len(texts)
        for k, (kind, text) in enumerate(zip(kinds, texts), 1):
            if kind == "<*>" or any(p in kind for p in PLACEHOLDERS):
                values[e.template_id, k][text] += 1
    want = {
        (*place, rank, value, n, n / totals[place[0]], len(counts))
        for place, counts in values.items()
        for rank, (value, n) in enumerate(sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:5], 1)
    }
    got = [tuple(r) for r in variable_values(events).collect()]
    assert len(got) == len(want) and set(got) == want
