"""Archives that other tools wrote, and what ours must hold."""

import gzip
import hashlib
import os
import re

import pytest

from obralens.llm import topk_search, warc
from obralens.sources.layers import new_run_dir


def record(payload, version="1.0", length="content-length"):
    """A made-up record as older crawlers write it."""
    return f"WARC/{version}\r\nwarc-type:response\r\nwarc-record-id: <urn:made-up:{len(payload)}>\r\n{length}: {len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n"


@pytest.fixture
def folder(spark):
    path = new_run_dir(spark, "made-up-archives").removeprefix("file:")
    os.makedirs(path, exist_ok=True)
    return path


@pytest.mark.parametrize("compressed", [False, True])
def test_older_versions_and_any_case(spark, folder, compressed):
    payloads = [b"one", b"", b"speaks of WARC/1.0 and " + record(b"nested"), b"last one"]
    records = [record(p, v, n) for p, v, n in zip(payloads, ["1.0", "1.1", "1.0", "1.0"], ["content-length", "Content-Length", "CONTENT-LENGTH", "Content-length"], strict=True)]
    data = b"".join(gzip.compress(r) for r in records) if compressed else b"".join(records)
    with open(os.path.join(folder, "crawl.warc" + ".gz" * compressed), "wb") as f:
        f.write(data)
    got = {(r.record_id, r.record_type, r.payload_bytes, r.payload_digest) for r in warc.read_archives(spark, folder).collect()}
    assert got == {(f"<urn:made-up:{len(p)}>", "response", len(p), hashlib.sha1(p).hexdigest()) for p in payloads}


def test_other_files_are_refused_and_empty_ones_give_nothing(spark, folder):
    open(os.path.join(folder, "empty.warc"), "wb").close()
    assert warc.read_archives(spark, folder).count() == 0
    with open(os.path.join(folder, "notes.txt"), "wb") as f:
        f.write(b"no archive\r\n" + record(b"one"))
    with pytest.raises(ValueError, match="notes.txt"):
        warc.read_archives(spark, folder)


def test_records_have_the_mandatory_headers(spark):
    path = new_run_dir(spark, "written") + "/archives"
    pages = spark.createDataFrame([(i, "http://a.org/", "x" * 1000) for i in (1, 2)], "id long, url string, html string")
    warc.write_archives(pages, path, "id", "url", "html")
    records = "".join(r.value for r in spark.read.text(path, wholetext=True).collect()).split("WARC/1.1\r\n")[1:]
    assert len(records) == 2
    for text in records:
        assert re.search(r"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", text)
        assert ("WARC-Type: revisit" in text) == ("\r\nWARC-Profile: http" in text) == ("<urn:page:1>" in text.split("WARC-Target-URI")[0])


def test_repeated_queries_are_answered_once(spark):
    rows = spark.createDataFrame([(0, [1, 0]), (0, [1, 0]), (1, [3, 0]), (2, [2, 5]), (3, None)], "vec_id long, vector array<long>")
    got = [tuple(r) for r in topk_search.top_k(rows, rows.where("vec_id = 0"), 5).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 3), (0, 2, 2, 2)]
