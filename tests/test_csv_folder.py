"""Tests for loading CSV directories. All files, including the corrupt ones, are synthetic."""

import random
from pathlib import Path

import pytest
from py4j.java_gateway import JavaMember
from flowsieve.plans.exports import salvage_failed_files
from flowsieve.sources.csv_files import list_csv_files
from tests.support.compare import assert_rows
from tests.support.files import write_files

EDGE_CASE_FILES = {
    "plain.csv": b"a,b,c\n1,2,3\n4,N/A, 6 \n",
    "other order+[1] 100%.csv": b'\xef\xbb\xbf"c",a,d\r\n"x,""y""",\\,"NULL"\r\nshort\r\nc,a,d',
    "breaks.csv": b'\n\r\na,"two\nlines"\n"1\r\n\n2",x\n\n,\n""\n \n',
    "stray quotes.csv": b'a,b\n5" disk,"x"y"z\n "a,b"\nlone\rreturn,\x00\n',
    "repeated.csv": b"a,b,a\n1,2,3\n",
    "_underscore.csv": b"b\n\xc3\xa9\n",
    "at 10:30 é.csv": b"c\n1\n",
    "header.csv": b"a,only_here\n",
    "empty.csv": b"",
    "blank.csv": b"\xef\xbb\xbf\n\r\n",
    "long.csv": b'a,b\n1,2\n"x\ny",2,3\n1,2,\n5\n',
    "unclosed.csv": b'a,b\n1,2\n3,"never\n5,6\n',
    "garbled.csv": b'a,b\n1,\xff\n"x\n\xe9",1,2,3\n5,6\n',
    "bad header.csv": b"a,\xff\n1,2\n",
    ".hidden.csv": b"a\n1\n",
    "notes.txt": b"a\n1\n",
    "upper.CSV": b"a\n1\n",
    "folder.csv/nested.csv": b"a\n1\n",
}


def test_listing_avoids_per_file_py4j_calls(spark, tmp_path, monkeypatch):
    input_dir = write_files(tmp_path, {f"{i}.csv": b"a" for i in range(300)})
    calls, original_call = [], JavaMember.__call__
    monkeypatch.setattr(
        JavaMember, "__call__", lambda *args: calls.append(1) or original_call(*args)
    )
    assert [file.n_bytes for file in list_csv_files(spark, input_dir)] == [1] * 300
    assert len(calls) < 30


def test_salvage_preserves_raw_bytes_of_malformed_records(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": b"uid,note\r\nC1,ok\r\n\r\nC2,\xe9\r\n"}
    )
    result = salvage_failed_files(spark, input_dir, str(tmp_path / "out"))
    assert_rows(result.recovered, [("a.csv", 1, "C1", "ok")])
    assert_rows(result.quarantined, [("a.csv", 2, 4, 1, "bad_encoding", 1, b"C2,\xe9")])
