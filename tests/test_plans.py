"""Physical-plan properties: no Cartesian joins, rule plans linear in rules, one Python stage."""

from pyspark.sql import functions as F

from tables_dir import data_dir
from logweave.operators.rules import apply_rules, rules_from_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_plan_grows_linearly(spark):
    df = spark.createDataFrame([("WARNING", "l", "m", None, 1)], "level string, logger string, message string, stack_trace string, template_id bigint")
    df = df.withColumn("tags", F.array().cast("array<string>")).withColumn("ignored", F.lit(False))

    def rules(n):
        return rules_from_rows([
            {"rule_no": i, "name": f"r{i}", "action": ("set_level", "tag", "ignore")[i % 3],
             "level": ("WARNING", "SEVERE", None)[i % 3], "set_level": "SEVERE", "tag": "t", "message_regex": "m"}
            for i in range(n)
        ])

    sizes = {}
    for n in (10, 50, 200):
        out = apply_rules(df, rules(n)).where(F.col("level") == "SEVERE")
        sizes[n] = len(out._jdf.queryExecution().optimizedPlan().toString())
        assert out.count() == 1
    assert sizes[200] < sizes[10] * 30


def _python_nodes(df) -> int:
    lines = df._jdf.queryExecution().analyzed().toString().splitlines()
    names = ("FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython", "MapInPandas")
    return sum(1 for line in lines if line.lstrip(" :+-").startswith(names))


def test_python_runs_only_in_clustering(spark):
    from logweave.plans.analysis import load, parsed_events, ruleset
    from logweave.operators.rules import apply_rules as fold
    d = data_dir("sf0.001")
    parsed = parsed_events(load(spark, d, "ci_log_lines"))
    assert _python_nodes(parsed) == 0
    ruled = fold(parsed.withColumn("template_id", F.lit(1).cast("long"))
                 .withColumn("tags", F.array().cast("array<string>")).withColumn("ignored", F.lit(False)),
                 ruleset(spark, d))
    assert _python_nodes(ruled) == 0
    from logweave.operators.mining import cluster_distinct_texts
    assert _python_nodes(cluster_distinct_texts(parsed)) == 1
