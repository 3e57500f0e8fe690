"""Periodic runs of words against a brute-force search; all texts are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from fleetlens.llm import runs


def brute_runs(words, least=12):
    """Every maximal stretch of equal words one period apart; of equal stretches, the one with the smallest period."""
    best = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(least, 2 * period):
                best.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return sorted((a, b - a, p) for (a, b), p in best.items())


def texts():
    draw = random.Random(5)
    out = [["a"] * 2500, (["a", "b", "c"] * 7 + ["d"]) * 9, []]
    fibonacci = [["a"], ["a", "b"]]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    out.append(fibonacci[-1])
    for n in range(120):
        words = [str(draw.randrange(draw.choice([2, 3, 30]))) for _ in range(n)]
        start, period = draw.randrange(n + 1), draw.randint(1, n // 2 + 1)
        out.append([w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)])
    return out


def test_runs_and_collapsed_texts_against_brute_force(spark):
    made = texts()
    rows = [(i, " \n".join(words), "clash") for i, words in enumerate(made)]
    rows += [(None, " ".join(made[1]), ""), (7, None, ""), (3, " ".join(made[3]), ""), (900, "\x85é " * 40, "")]
    df = spark.createDataFrame(rows, "k long, t string, runs string")
    got = runs.collapse_runs(df, "k", "t").collect()
    assert len(got) == len(rows)
    by_text = {(r.id, r.n_words): r for r in got}
    for key, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        row = by_text[key, len(words)]
        expected = brute_runs(words)
        assert [tuple(r) for r in row.runs] == expected
        dropped = {i for a, n, p in expected for i in range(a + p, a + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert runs.collapse_runs(df.limit(0), "k", "t").count() == 0


def test_digests_name_the_longest_run(spark):
    df = spark.createDataFrame([(1, "x " + "a b " * 7 + "c " * 14 + "y"), (2, "none")], "k long, t string")
    rows = {r.id: r for r in runs.run_digests(runs.collapse_runs(df, "k", "t")).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (2, 1, 14, 2, 7000)
    assert (rows[2].n_runs, rows[2].start, rows[2].exponent_milli) == (0, None, None) and rows[2].runs_sha256
    listed = spark.range(1).select(F.sha2(F.lit("1,14,2\n15,14,1\n").cast("binary"), 256)).first()[0]
    assert rows[1].runs_sha256 == listed


def test_pairs_of_one_step_do_not_overlap():
    draw = np.random.default_rng(2)
    for _ in range(50):
        symbols, text = draw.integers(0, 3, 60), np.sort(draw.integers(0, 4, 60))
        places, pair = runs.replace_pairs(symbols, text)
        assert len(places) and (np.diff(places) > 1).all() and (text[places] == text[places + 1]).all()
        pairs = {}
        for place, number in zip(places.tolist(), pair.tolist()):
            assert pairs.setdefault(number, (symbols[place], symbols[place + 1])) == (symbols[place], symbols[place + 1])
