"""Repeating rows over a settings list and attaching a one-row aggregate."""

from __future__ import annotations

from pyspark.sql import functions as F

from foldwise.functions.fanout import attach_row, repeat_over


def test_repeat_over_gives_every_row_each_entry(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "id int, s string")
    entries = [(0, [1.0, 2.0]), (1, []), (2, None)]
    out = repeat_over(df, entries, [("cand", "int"), ("w", "array<double>")])
    assert out.columns == ["id", "s", "cand", "w"]
    got = sorted((r["id"], r["s"] or "", r["cand"], tuple(r["w"]) if r["w"] is not None else None)
                 for r in out.collect())
    want = sorted((i, s or "", c, tuple(w) if w is not None else None)
                  for i, s in [(1, "a"), (2, None), (2, None)] for c, w in entries)
    assert got == want
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_attach_row_keeps_types_and_values(spark):
    df = spark.range(3)
    one = spark.createDataFrame([(2.5, None, [1, 2], {"k": 1.0}, (3, "x"))],
                                "m double, n long, a array<int>, mp map<string,double>, st struct<i:int,t:string>")
    out = attach_row(df, one)
    assert [f.dataType for f in out.schema.fields[1:]] == [f.dataType for f in one.schema.fields]
    rows = out.collect()
    assert len(rows) == 3
    assert all(r["m"] == 2.5 and r["n"] is None and r["a"] == [1, 2] and r["mp"] == {"k": 1.0}
               and r["st"]["i"] == 3 and r["st"]["t"] == "x" for r in rows)


def test_attach_row_of_global_aggregate_and_empty_table(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "x double")
    centred = attach_row(df, df.agg(F.avg("x").alias("mu"))).select((F.col("x") - F.col("mu")).alias("d"))
    assert sorted((r["d"] for r in centred.collect()), key=lambda v: (v is None, v)) == [-1.0, 1.0, None]
    empty = attach_row(df, df.where("x > 10").select("x"))
    assert empty.count() == 0
