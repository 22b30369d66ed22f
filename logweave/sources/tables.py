"""Loading the collector's tables from a folder of Parquet files.

Each table is read with a fixed schema, so a file with extra or reordered
columns still yields the columns the jobs expect, and column pruning and
filters reach the Parquet scan.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LINE_SCHEMA = "source string, line_no bigint, line string, received_at timestamp"

SCHEMAS = {
    "ci_log_lines": LINE_SCHEMA,
    "syslog_lines": LINE_SCHEMA,
    "log_rules": (
        "rule_no int, name string, action string, level string, logger_regex string, "
        "template_id bigint, message_regex string, stack_regex string, tag string, set_level string"
    ),
    "incident_reports": (
        "incident_id bigint, host string, reported_at string, before_s bigint, after_s bigint, "
        "threshold_s bigint, opened_by string, opened_at timestamp, note string"
    ),
    "triage_labels": (
        "source string, line_start bigint, label string, labeled_by string, labeled_at timestamp"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its fixed schema (no inference)."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder of Parquet files that jobs add to; empty while nothing is stored.

    Spark adds every partition column it finds; only those of ``schema`` are returned.
    """
    try:
        found = spark.read.schema(schema).option("basePath", path).parquet(path)
        return found.select(*StructType.fromDDL(schema).names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        fields = StructType.fromDDL(schema)
        return spark.range(0).select(*[F.lit(None).cast(field.dataType).alias(field.name) for field in fields])
