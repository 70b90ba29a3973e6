"""Repeated runs, phrases and toxic passages against plain versions of what they compute."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from foldwise.llm import phrases, repeated_runs, toxicity

SCHEMA = "doc_id long, text string, lang string, phrase string, score string"


def plain_runs(words: list, least: int, repeats: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // repeats + 1):  # the smallest period of a stretch comes first
        same = [a == b for a, b in zip(words, words[period:], strict=False)]
        for m in re.finditer("1+", "".join("01"[x] for x in same)):
            length = m.end() - m.start() + period
            if length >= max(least, repeats * period):
                found.setdefault((m.start(), length), period)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_plain_search():
    draw = random.Random(1)
    for _ in range(1500):
        words = [draw.randint(1, draw.choice([1, 2, 3, 9])) for _ in range(draw.randint(0, 60))]
        at, period = draw.randint(0, len(words)), draw.randint(1, 9)
        words = words[:at] + (words[at:at + period] * 30)[:len(words) - at]
        least, repeats = draw.choice([1, 6, 24]), draw.choice([3, 4])
        found = repeated_runs.find_runs(np.array(words, np.int64), least, repeats)
        assert sorted(map(tuple, found.tolist())) == plain_runs(words, least, repeats)


def test_collapsed_texts(spark):
    draw = random.Random(3)
    texts = [None, "", "one", "a b " * 40, "x\ty\n" * 10 + "z", "A a " * 30, "é ß\x0b" * 20 + "tail " + "no " * 300_000]
    texts += [" ".join(draw.choice("abcdefgh") for _ in range(200)) + " p q r" * draw.randint(1, 20) for _ in range(30)]
    rows = [(i, text, None, "clash", "clash") for i, text in enumerate(texts)] + [(None, "k " * 30, None, None, None)] * 2
    found = repeated_runs.collapse_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", "k " * 30 if row["doc_id"] is None else texts[row["doc_id"]] or "")
        runs = [tuple(run) for run in row["runs"]]
        assert row["n_words"] == len(words)
        if len(words) < 1_000:
            assert runs == plain_runs(words, 24, 3)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["text"] == " ".join(word for i, word in enumerate(words) if i not in gone)
        assert (row["strongest"] is None) == (not runs)
        if runs:
            assert tuple(row["strongest"]) == max(runs, key=lambda run: run[1] / run[2])


def plain_phrases(rows, longest: int, least: int, share: int, top: int) -> list[tuple]:
    f, n = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    often = {x: a for x, a in f.items() if len(x) > 2 and a >= least}
    held = {(lang, *words[i:i + k]) for (lang, *words), a in often.items() for k in range(2, len(words))
            for i in range(len(words) - k + 1) if 100 * a >= share * f[lang, *words[i:i + k]]}
    ranked, places = [], Counter()
    for x in often.keys() - held:
        lang, *words = x
        score, k = min((2_000_000 * f[x] // (f[lang, *words[:k]] + f[lang, *words[k:]]), k) for k in range(1, len(words)))
        ranked.append((lang, -score, -f[x], " ".join(words).encode(), f[lang, *words[:k]], f[lang, *words[k:]]))
    found = []
    for lang, score, a, phrase, left, right in sorted(ranked):
        places[lang] += 1
        if places[lang] <= top:
            found.append((lang, places[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return found


def test_phrases_equal_a_plain_count(spark):
    draw = random.Random(5)
    words = ["new", "York", "city", "of", "the", "été", "été,", "stop.\n", "é\tü", "A", *(f"w{i}" for i in range(20))]
    texts = [" ".join(draw.choice(words) if draw.random() < 0.5 else "new York city" for _ in range(80)) for _ in range(120)]
    rows = [(i, text, draw.choice(["en", "fr", None]), "clash", "clash") for i, text in enumerate(texts)]
    rows += [rows[0]] * 3 + [(None, None, "en", None, None), (7, "", "de", None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    for settings in ({"longest": 4, "least": 8, "share": 80, "top": 25}, {"longest": 3, "least": 30, "share": 50, "top": 2000}):
        found = phrases.mine_phrases(table, **settings)
        expected = plain_phrases([(row[2], row[1]) for row in rows], **settings)
        assert len(expected) > 20 and sorted(map(tuple, found.collect())) == expected
    assert phrases.mine_phrases(table.limit(0)).collect() == []


def test_maximal_segments():
    def plain(scores: list[float], first: int, end: int) -> list[tuple[int, int]]:
        sums = [(sum(scores[a:b]), a - b, a, b) for a in range(first, end) for b in range(a + 1, end + 1)]
        best = max(sums, default=(0, 0, 0, 0))
        if best[0] <= 0:
            return []
        return [*plain(scores, first, best[2]), best[2:], *plain(scores, best[3], end)]

    draw = random.Random(2)
    for _ in range(500):
        scores = [draw.choice([-1.0, -1.0, 4 * draw.random()]) for _ in range(draw.randint(0, 20))]
        assert [x[:2] for x in toxicity.segments(np.array(scores, float))] == plain(scores, 0, len(scores))


def test_toxic_texts_are_told_from_others(spark):
    # The insults and texts are made up for the test.
    draw = random.Random(4)
    usual = [a + b for a in ("gar", "win", "sto", "lam", "riv", "clo") for b in ("den", "ter", "ne", "p", "er", "ud")]

    def text(toxic: int) -> str:
        words = [draw.choice(usual) for _ in range(draw.randint(5, 200))]
        if toxic:
            words[draw.randrange(len(words))] = "you Nitwit" + draw.choice(["", "s", "ted", "tery", "!"])
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(1500)]
    labelled = spark.createDataFrame([*rows[:1000], (None, None, 0), (5, "no label", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled)
    held_out = [(i, text, "clash", None, None) for i, text, _ in rows[1000:]] + [(None, None, None, None, None), (-1, "", None, None, None)]
    held_out += [(-2, "garden winter " * 50_000, None, None, None), (-3, "stone nitwitish lamp", None, None, None)]
    scores = {row["doc_id"]: row for row in toxicity.score_toxicity(spark.createDataFrame(held_out, SCHEMA), model).collect()}
    assert all((scores[i]["score"] >= 0.3) == bool(label) for i, _, label in rows[1000:])
    assert scores[None]["score"] == scores[-1]["score"] < 0.3 and scores[-2]["score"] < 0.3 <= scores[-3]["score"]
    assert [(x["first"], x["end"]) for x in scores[-3]["passages"]] == [(1, 2)]
    unfitted = toxicity.fit_toxicity(labelled.limit(0))
    assert toxicity.score_toxicity(labelled, unfitted).first()["score"] == 0.5


def test_words_of_toxic_texts_alone_have_finite_weights():
    whole = "badword$"
    starts = [whole[:k] for k in range(toxicity.SHORTEST, len(whole) + 1)]
    n = 100_000
    counts = pa.table({"start": [*starts, "go"], "toxic": [n] * len(starts) + [0], "clean": [0] * len(starts) + [n]})
    weights = toxicity.log_odds(counts)
    assert [*weights] == starts
    # each further letter makes the odds about n / PRIOR times as large
    assert np.allclose(np.diff([*weights.values()]), np.log(n / toxicity.PRIOR), atol=0.01)
