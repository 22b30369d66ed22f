"""What the corpus operations share: reading tables, Python over texts, broadcasts of checked size."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweave.session import ship_by_value, stable

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

#: A measured table of at most this many narrow rows may be sent to every executor.
BROADCAST_ROWS = 200_000


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table with its fixed schema; a column that the files lack is null."""
    return spark.read.schema(DOCUMENTS).parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def small_side(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, materialized in shared storage, as a side of a join.

    It is broadcast if it has at most ``most_rows`` rows, by count; beyond
    that, Spark shuffles both sides as for any other join.
    """
    df = stable(df)
    return F.broadcast(df) if df.count() <= most_rows else df


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_texts(
    docs: DataFrame, setup: Callable[[], Callable[[str | None], tuple]], fields: str, keep: str = "doc_id bigint"
) -> DataFrame:
    """The columns ``keep`` and ``fields`` for every row: what a Python function makes of its whole text.

    ``setup`` runs once per task and returns that function. Rows come in Arrow
    batches and are handled one by one, so memory does not grow with the table.
    """
    ship_by_value(__name__)
    ship_by_value(setup.__module__)
    kept = StructType.fromDDL(keep).names
    schema = to_arrow_schema(StructType.fromDDL(f"{keep}, {fields}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = setup()
        for batch in batches:
            if rows := [of(text.as_py()) for text in batch["text"]]:
                made = [pa.array(c, f.type) for c, f in zip(zip(*rows), list(schema)[len(kept) :])]
                yield pa.RecordBatch.from_arrays([*(batch[c].cast(schema.field(c).type) for c in kept), *made], schema=schema)

    return docs.select(*kept, "text").mapInArrow(run, f"{keep}, {fields}")
