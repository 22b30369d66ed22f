from pathlib import Path

import duckdb
import pytest
from tables_dir import data_dir

from logweave import llm

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def docs(spark):
    """Build a documents table from (doc_id, text) or longer rows."""

    def build(rows, schema=DOCUMENTS):
        width = len(schema.split(","))
        return spark.createDataFrame([(*row, *[None] * (width - len(row))) for row in rows], schema)

    return build


@pytest.fixture
def tables_against_sql(spark):
    """Compare a job over the documents tables with its SQL, read from beside the job."""

    def compare(job, file):
        query = (Path(llm.__file__).parent / file).read_text()
        for folder in ("sf0.001", "sf0.01", "odd"):
            tables = data_dir(folder)
            with duckdb.connect() as db:
                db.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables}/documents.parquet')")
                expected = db.execute(query)
                columns, rows = [c[0] for c in expected.description], expected.fetchall()
            found = job(spark, tables)
            assert found.columns == columns and rows
            assert sorted(map(tuple, found.collect()), key=repr) == sorted(rows, key=repr)

    return compare
