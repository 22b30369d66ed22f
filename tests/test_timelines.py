import re

from pyspark.sql import functions as F
from logweave.plans import timelines

BUILD = re.compile(r"([^\s\[]+) #(\d+)")
SCHEMA = "source string, line_start bigint, timestamp timestamp, level string, ignored boolean, message string"


def test_builds_named_in_a_message(spark):
    # Made-up messages.
    texts = ["a #1 and b #2, a #1", "x#3 [job #4] #5 c #6d #7", "", "no build # 1", "é/ü #12x #13", "w" * 80000 + " #8", None]
    events = spark.createDataFrame([("h/f", i, None, "INFO", False, t) for i, t in enumerate(texts)], SCHEMA)
    found = [(r.line_start, r.job, r.number) for r in timelines.build_mentions(events).collect()]
    want = {(i, *m) for i, t in enumerate(texts) for m in BUILD.findall(t or "")}
    assert len(found) == len(want) and set(found) == want


def test_one_build_reads_one_folder(spark, tmp_path):
    events = [("h/f", i, None, "INFO", False, f"job #{i}") for i in range(300)]  # made up
    timelines.store_mentions(spark.createDataFrame(events, SCHEMA), str(tmp_path / "m"))
    assert len(list((tmp_path / "m").glob("part=*"))) > 50
    read = spark.read.parquet(str(tmp_path / "m")).where(
        F.col("part") == timelines.part_of(*map(F.lit, ("h", "job", "7")))
    )
    assert len({r.part for r in read.select("part").collect()}) == 1
    assert [r.line_start for r in timelines.build_timeline(spark, str(tmp_path / "m"), "h", "job", "7").collect()] == [7]
