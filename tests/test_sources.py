import gzip
import os
import tempfile

import pytest

from logweave.sources.lines import read_log_files


def test_read_log_files(spark):
    root = tempfile.mkdtemp(prefix="logs-")
    os.makedirs(os.path.join(root, "h1", "logs"))
    # Made-up file contents: a BOM, CRLF and lone CR endings, a blank line and
    # a byte sequence that is not UTF-8.
    with open(os.path.join(root, "h1", "logs", "a.log"), "wb") as f:
        f.write(b"\xef\xbb\xbfpre\r\nline two\rline three\n\nbad \xff\xfe byte\nlast\n")
    lines = [f"row {i} " + "x" * (i % 50) for i in range(5000)]
    with gzip.open(os.path.join(root, "h1", "logs", "b.log.gz"), "wb") as f:
        f.write(("\n".join(lines) + "\n").encode())
    with open(os.path.join(root, "big.log"), "wb") as f:
        f.write(("\n".join(lines)).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_log_files(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by = {}
    for r in rows:
        by.setdefault(r.source, {})[r.line_no] = r.line
    assert set(by) == {"h1/logs/a.log", "h1/logs/b.log.gz", "big.log"}
    a = by["h1/logs/a.log"]
    assert [a[i] for i in sorted(a)][1:] == ["line two", "line three", "", "bad �� byte", "last"]
    assert a[1].endswith("pre")
    for name in ("h1/logs/b.log.gz", "big.log"):
        assert sorted(by[name]) == list(range(1, 5001))
        assert [by[name][i] for i in range(1, 5001)] == lines


def test_compressed_copy_is_a_file_of_its_own(spark):
    root = tempfile.mkdtemp(prefix="logs-")
    with open(os.path.join(root, "ci.log"), "wb") as f:
        f.write(b"one\ntwo\n")
    with gzip.open(os.path.join(root, "ci.log.gz"), "wb") as f:
        f.write(b"one\n")
    rows = {(r.source, r.line_no) for r in read_log_files(spark, root).collect()}
    assert rows == {("ci.log", 1), ("ci.log", 2), ("ci.log.gz", 1)}


@pytest.mark.xfail(strict=True, reason="the line reader drops a leading UTF-8 byte order mark")
def test_leading_bom_is_kept(spark):
    root = tempfile.mkdtemp(prefix="logs-")
    with open(os.path.join(root, "a.log"), "wb") as f:
        f.write(b"\xef\xbb\xbfpre\nnext\n")
    first = read_log_files(spark, root).where("line_no = 1").first()
    assert first.line == "\ufeffpre"
