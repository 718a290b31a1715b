"""Readers and writers, checked by round trips through fresh folders."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from sparktally.sources.delimited import read_delimited
from sparktally.sources.sinks import read_csv, read_tsv, write_csv, write_tsv
from sparktally.sources.text import read_lines, read_text_lines


def _expected_offsets(root):
    rows = []
    for folder, _, names in os.walk(root):
        for name in names:
            path = os.path.join(folder, name)
            data = open(path, "rb").read()
            start = 0
            parts = data.split(b"\n")
            if parts and parts[-1] == b"":
                parts = parts[:-1]
            for raw in parts:
                text = raw.decode("utf-8")
                rows.append((os.path.relpath(path, root), start, text.rstrip("\r")))
                start += len(raw) + 1
    return sorted(rows)


def _write(root, rel, content: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(content)


def test_read_text_lines_gives_file_offsets(spark, scratch):
    _write(scratch, "shelf-1/a.txt", "first line\n\nthird – ü\n".encode())
    _write(scratch, "shelf-1/b.txt", b"no newline at end")
    _write(scratch, "shelf 2/c d.txt", b"crlf line\r\nnext\r\n")
    got = sorted(tuple(r) for r in read_text_lines(spark, scratch).collect())
    assert got == _expected_offsets(scratch)


def test_read_text_lines_across_many_splits(spark, scratch):
    # Made-up lines of uneven length, in a file cut into several input splits.
    lines = [("x" * (i % 37)) + f" line {i} é" for i in range(3000)]
    _write(scratch, "big/one.txt", ("\n".join(lines) + "\n").encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_lines(spark, scratch, number_col="line_no")
        assert df.rdd.getNumPartitions() >= 1
        got = sorted((r.book, r.line_offset, r.line) for r in df.collect())
        numbers = sorted((r.line_offset, r.line_no) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == _expected_offsets(scratch)
    assert [n for _, n in numbers] == list(range(1, 3001))


def test_read_lines(spark, scratch):
    _write(scratch, "t.txt", b"a\nb\n")
    assert [r.line for r in read_lines(spark, scratch).collect()] == ["a", "b"]


SCHEMA = "id bigint, name string, score int"


def test_read_delimited_types_and_empty_fields(spark, scratch):
    _write(scratch, "x.dat", "1::Name: with, \"quotes\" ::5\n2::::\n".encode())
    rows = read_delimited(spark, scratch, SCHEMA).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, 'Name: with, "quotes" ', 5), (2, None, None)]


@pytest.mark.parametrize("content", [b"1::short\n", b"x::name::5\n", b"1::a::5::extra\n"])
def test_read_delimited_rejects_bad_lines(spark, scratch, content):
    _write(scratch, "x.dat", content)
    with pytest.raises((Py4JJavaError, PySparkException)):
        read_delimited(spark, scratch, SCHEMA).select("id").collect()


def test_read_delimited_latin1(spark, scratch):
    _write(scratch, "x.dat", "7::Caf\xe9::3\n".encode("latin-1"))
    rows = read_delimited(spark, scratch, SCHEMA, encoding="ISO-8859-1").collect()
    assert [tuple(r) for r in rows] == [(7, "Café", 3)]


def test_tsv_round_trip_without_quoting(spark, scratch):
    df = spark.createDataFrame([('say "hi"', 3), ("", 1), ("a,b", 2)], "word string, count bigint")
    path = os.path.join(scratch, "out")
    write_tsv(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert sorted(text.splitlines()) == sorted(['say "hi"\t3', "\t1", "a,b\t2"])
    back = read_tsv(spark, path, "word string, count bigint")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


AWKWARD = [(" leading", 1.5, None, -1.5), ("trailing ", None, 2.0, 2.0), ("a,b", 2.0, 3.0, 1.0),
           ('q"q', 3.0, 1.0, -2.0), ("", 4.0, 4.0, 0.0), (None, 5.0, 1e-5, -4.99999),
           ("line\nbreak", 0.1 + 0.2, 1.0, 0.7), ("Ünïcødé: колонна (1999)", 1.0, 2.0, 1.0)]


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    schema = "title string, M double, F double, diff double"
    df = spark.createDataFrame(AWKWARD, schema)
    path = os.path.join(scratch, "report.csv")
    write_csv(df, path, order=[("diff", True)])
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    text = open(os.path.join(path, parts[0]), encoding="utf-8").read()
    assert text.startswith("title,M,F,diff\n")
    assert '" leading",1.5,,-1.5' in text and '"q""q"' in text and '"",4.0' in text
    back = read_csv(spark, path, schema)
    assert sorted(map(repr, (tuple(r) for r in back.collect()))) == sorted(map(repr, AWKWARD))


def test_delimited_fields_are_cut_without_patterns(spark, scratch, capsys):
    # Lines made up for the test, with carriage returns and single colons.
    path = os.path.join(scratch, "films.dat")
    with open(path, "wb") as file:
        file.write(b"1::A::B\r\n2::::x\r\r\n3::C::\n4::a:b::\r\n")
    films = read_delimited(spark, path, "movie_id bigint, title string, genres string")
    assert sorted(map(tuple, films.collect())) == [(1, "A", "B"), (2, None, "x\r"), (3, "C", None), (4, "a:b", None)]
    films.explain()
    project = [line for line in capsys.readouterr().out.split("\n") if "Project [" in line]
    assert project and not any("split(" in line or "regexp" in line for line in project)
