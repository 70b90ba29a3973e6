"""Personal data beyond the validated formats. All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from foldwise.llm import personal_data, queries


def account(draw: random.Random) -> str:
    """A made-up account number with right check digits."""
    body = "".join(draw.choices("0123456789", k=16))
    return f"DE{98 - int(body + '131400') % 97:02}{body}"


def test_account_check_digits(spark):
    draw = random.Random(3)
    right = [account(draw) for _ in range(50)] + ["GB82 WEST 1234 5698 7654 32"]
    wrong = [number[:-1] + str((int(number[-1]) + 1) % 10) for number in right]
    rows = spark.createDataFrame([(n,) for n in right + wrong], "n string").select(personal_data.account_checks(F.col("n")))
    assert [row[0] for row in rows.collect()] == [True] * len(right) + [False] * len(wrong)


def test_rare_spelled_out_addresses_and_accounts_are_found(spark, tmp_path):
    draw = random.Random(4)
    rows = [(i, f"plain words number {i} and nothing else") for i in range(3000)]
    wanted = {5: "mia.lund (at) example (dot) org", 6: "mia.lund at example dot org", 7: account(draw), 8: "555 010 4477 12"}
    clean = {10: "look at example.org today", 11: "DE00123412341234123412", 12: "on 2024-05-17 it rained", 13: "id_123456789012"}
    rows += [(10_000 + i, f"Please write: phone {text}" if i == 8 else f"Please note {text}") for i, text in (wanted | clean).items()]
    rows += [(20_000, None), (20_000, None)]
    for corpus in (rows, rows[-10:]):  # many clean documents, or hardly any
        folder = tmp_path / str(len(corpus))
        spark.createDataFrame(corpus, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
        found = {row["doc_id"] - 10_000: row["spans"] for row in queries.personal_data(spark, str(folder)).collect() if row["spans"]}
        assert set(found) == set(wanted)
        texts = dict(corpus)
        for i, span in found.items():
            _, start, end = span.split(":")
            assert texts[10_000 + i][int(start):int(end)] == wanted[i]
