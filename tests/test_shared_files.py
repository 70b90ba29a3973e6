"""The shared run log and the readers of messy or differing CSV files."""

from __future__ import annotations

from collections import Counter

import pytest

from foldwise.sources import csv_files


def records(spark, *names: str):
    return spark.createDataFrame([(name, "auc", 0.5, [0.4, 0.6]) for name in names],
                                 "exp_name string, metric string, cv_score double, fold_scores array<double>")


def test_lenient_reader_gives_back_every_good_record(spark, tmp_path):
    # The messages are made up to be hard to read.
    texts = ["a,b", 'say "hi"', "  pad ", "line\nbreak", "cr\r\nlf", "back\\slash\\", "", "é\xa0ü", '"', "\n\n", "tab\t", "a\rb", '\\"x\\",', "x" * 50_000]
    expected = Counter()
    for name, end in (("one", "\n"), ("two", "\r\n")):
        lines = [f"v1,v2,,,{end}"]
        for i in range(600):
            text = texts[i % len(texts)]
            quoted = '"' + text.replace('"', '""') + '"' if i % 3 or any(c in text for c in ',"\r\n') else text
            lines.append(f"ham,{quoted},,,{'' if i % 7 else ',x,'}{end}")
            expected[text] += i % 7 > 0
            if i % 50 == 0:
                lines.append(f"spam,too short{end}")
        (tmp_path / f"{name}.csv").write_bytes("".join(lines).encode("latin-1"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500k")  # records cross the parts of a file
    try:
        found = csv_files.read_csv_lenient(spark, str(tmp_path), ["v1", "v2", "", "", ""], {"v2": "text", "v1": "label"})
        rows = found.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found.columns == ["text", "label"] and Counter(r["text"] for r in rows) == expected and {r["label"] for r in rows} == {"ham"}


def test_prediction_files_meet_by_id(spark, tmp_path):
    (tmp_path / "a.csv").write_text("pred,Id\n0.5,1\n,2\n0.25,7\n")
    (tmp_path / "b.csv").write_text("note,PassengerId,value\nx,7,1\nx,3,0\n")
    (tmp_path / "notes.txt").write_text("not a prediction file")
    found = csv_files.read_prediction_files(spark, str(tmp_path))
    assert found.columns == ["id", "a", "b"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == [(1, 0.5, None), (2, None, None), (3, None, 0.0), (7, 0.25, 1.0)]
    (tmp_path / "c.csv").write_text("id,first,second\n1,2,3\n")
    with pytest.raises(ValueError, match="c.csv: 2 prediction columns"):
        csv_files.read_prediction_files(spark, str(tmp_path))
