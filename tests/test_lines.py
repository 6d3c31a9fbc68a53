"""Parsing and writing of histogram text lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from visbag.sources import lines as L

SCHEMA = "file string, line_no bigint, value string"


def _frame(spark, values):
    return spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)], SCHEMA)


def test_labeled_worked_examples(spark):
    values = [
        "0,a.jpg,1 2 3",
        "2,1 2 3",
        "-1,c.jpg,0 0 0",
        "1,b.jpg,1  2 3",
        "0,a.jpg,",
        "0,a.jpg,1 2",
        "0,a.jpg,1 NaN 3",
        "1,a,b.jpg,1 2 3",
        "",
        "  3,x.png,4 5 6 \r",
        "12.0,y.png,1 2 3",
        "n/a,z.png,1 2 3",
        "1,q.png,1 -3 2",
        "1,q.png,1 4.5 2",
        "1,q.png,1 Infinity 2",
        "1,q.png,1 x5 2",
        "1,q.png,1 2 3 4",
        "\t",
    ]
    got = {r["line_no"]: r for r in L.parse_labeled_lines(_frame(spark, values), dim=3).collect()}
    assert (got[1]["label"], got[1]["file_name"], got[1]["features"]) == (0.0, "a.jpg", [1.0, 2.0, 3.0])
    assert (got[2]["label"], got[2]["file_name"], got[2]["features"]) == (2.0, None, [1.0, 2.0, 3.0])
    assert got[3]["label"] == -1.0 and got[3]["features"] == [0.0, 0.0, 0.0]
    assert got[4]["features"] == [1.0, 2.0, 3.0]
    assert got[5]["reason"] == "width"
    assert got[6]["reason"] == "width"
    assert got[7]["reason"] == "token"
    assert got[8]["reason"] == "fields"
    assert got[9]["reason"] == "blank"
    assert got[10]["reason"] is None and got[10]["features"] == [4.0, 5.0, 6.0]
    assert got[11]["label"] == 12.0
    assert got[12]["reason"] == "label"
    assert got[13]["reason"] == "token"
    assert got[14]["reason"] is None and got[14]["features"] == [1.0, 4.5, 2.0]
    assert got[15]["reason"] == "token"
    assert got[16]["reason"] == "token"
    assert got[17]["reason"] == "width"
    assert got[18]["reason"] == "blank"


def test_overflowing_count_is_a_bad_token(spark):
    got = L.parse_vector_lines(_frame(spark, ["1e999 1 1"]), dim=3).collect()[0]
    assert got["reason"] == "token"


def test_vector_lines_accept_leading_doubled_trailing_spaces(spark):
    values = ["  1 2  3 ", "1 2", "", "1 NaN 3", "1 -1 3"]
    got = {r["line_no"]: r for r in L.parse_vector_lines(_frame(spark, values), dim=3).collect()}
    assert got[1]["features"] == [1.0, 2.0, 3.0]
    assert [got[i]["reason"] for i in (2, 3, 4, 5)] == ["width", "blank", "token", "token"]


def test_long_bad_line_parses_quickly(spark):
    # A long line with a bad last token must not make the pattern backtrack.
    value = "1,a.png," + " ".join(["123"] * 199) + " 12x"
    got = L.parse_labeled_lines(_frame(spark, [value]), dim=200).collect()[0]
    assert got["reason"] == "token"


def test_write_then_read_round_trip(spark):
    rows = spark.createDataFrame(
        [
            ("f", 1, 3.0, "a b+c.png", [1.0, 0.0, 4.5]),
            ("f", 2, -1.0, None, [0.0, 0.0, 0.0]),
            ("g", 1, 12.0, "x", [1e-7, 2.0, 123456789.0]),
        ],
        "file string, line_no bigint, label double, file_name string, features array<double>",
    )
    text = L.labeled_text(rows)
    values = {r["line_no"] if r["file"] == "f" else 10: r["value"] for r in text.collect()}
    assert values[1] == "3,a b+c.png,1 0 4.5"
    assert values[2] == "-1,0 0 0"
    back = L.read_labeled_vectors(text, dim=3).select("file", "line_no", "label", "file_name", "features")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_vector_text_round_trip(spark):
    rows = spark.createDataFrame([("f", 1, [1.0, 2.5, 0.0])], "file string, line_no bigint, features array<double>")
    text = L.vector_text(rows)
    assert text.first()["value"] == "1 2.5 0"
    assert L.read_vectors(text, dim=3).first()["features"] == [1.0, 2.5, 0.0]


def test_writer_keeps_lines_per_file(spark, scratch):
    rows = spark.createDataFrame(
        [("histograms/train-1.txt", i, f"{i} 1 2") for i in range(1, 6)], SCHEMA
    )
    L.write_lines(rows, f"{scratch}/out")
    back = spark.read.text(f"{scratch}/out").select(F.col("value"), F.col("file"))
    assert sorted(r["value"] for r in back.collect()) == sorted(f"{i} 1 2" for i in range(1, 6))


def test_text_folder_readers_number_lines_and_handle_errors(spark, scratch):
    import pytest
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    folder = f"{scratch}/text"
    import os

    os.makedirs(f"{folder}/a")
    with open(f"{folder}/a/train-1.txt", "w") as fh:
        fh.write("0,x.png,1 2 3\n\n2,4 5 6 \r\n1,y.png,1 2\n")
    with open(f"{folder}/a/vec.txt", "w") as fh:
        fh.write("1 2 3\n4 5 6")
    lines = {(r["file"].rsplit("/", 1)[1], r["line_no"]): r["value"] for r in L.read_text_lines(spark, folder).collect()}
    assert lines[("train-1.txt", 3)] == "2,4 5 6 \r" and lines[("vec.txt", 2)] == "4 5 6"
    assert ("train-1.txt", 5) not in lines
    kept = L.read_labeled_text(spark, f"{folder}/a/train-1.txt", dim=3, on_error="keep").collect()
    assert sorted((r["line_no"], r["reason"]) for r in kept) == [(1, None), (2, "blank"), (3, None), (4, "width")]
    dropped = L.read_labeled_text(spark, f"{folder}/a/train-1.txt", dim=3, on_error="drop", quarantine_path=f"{scratch}/q")
    assert sorted(r["line_no"] for r in dropped.collect()) == [1, 3]
    assert spark.read.parquet(f"{scratch}/q").where("not good").count() == 2
    with pytest.raises((PySparkException, Py4JJavaError)):
        L.read_labeled_text(spark, f"{folder}/a/train-1.txt", dim=3, on_error="fail").collect()
    assert [r["features"] for r in L.read_vector_text(spark, f"{folder}/a/vec.txt", dim=3, on_error="fail").orderBy("line_no").collect()] == [[1.0, 2.0, 3.0], [4.0, 5.0, 6.0]]


def test_large_source_file_is_split_into_ordered_parts(spark, scratch):
    import glob
    import os

    rows = spark.createDataFrame(
        [("histograms/train-big.txt", i, f"{i} 0 0") for i in range(1, 401)], SCHEMA
    ).repartition(7)
    L.write_lines(rows, f"{scratch}/out")
    parts = sorted(glob.glob(f"{scratch}/out/*/part-*.txt"))
    assert len(parts) > 1
    lines = []
    for part in parts:
        with open(part) as fh:
            lines.extend(line.rstrip("\n") for line in fh)
    assert lines == [f"{i} 0 0" for i in range(1, 401)]
    assert all(os.path.getsize(p) > 0 for p in parts)
