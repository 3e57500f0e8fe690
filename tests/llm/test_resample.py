"""Importance resampling against a plain version; all texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from fleetlens.llm import resample

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {65 + i: 97 + i for i in range(26)}


def features(text):
    words = WORDS.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(crc32(run.encode()) % 10_000 for run in runs)


def made_texts():
    draw = random.Random(8)
    vocabulary = ["The", "tool", "İstanbul", "é", "x" * 70, "42", "run", "ÄÖ", "half-way", "a\0b"]
    texts = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(0, 60)))) for i in range(300)]
    return texts + [(7, texts[7][1]), (None, "no id " * 20), (400, None), (401, ""), (402, "word " * 30_000)]


def test_drawn_documents_against_a_plain_version(spark):
    rows, target = made_texts(), [("the tool run",), (None,), ("Half-way run 42",)]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "k long, t string, score int")
    got = resample.resample(df, "k", "t", spark.createDataFrame(target, "q string"), "q", percent=20).collect()
    corpus, wanted = sum((features(t)[1] for _, t in rows), Counter()), sum((features(t)[1] for (t,) in target), Counter())
    all_corpus, all_wanted = corpus.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted)))
    expected = []
    for key, text in rows:
        n_words, own = features(text)
        weight = sum(n * gain(b) for b, n in own.items())
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((key, n_words, own.total(), weight, score))
    assert Counter(expected) == Counter((r.id, r.n_words, r.n_features, r.weight, r.score) for r in got)
    able = sorted((-e[4], -1 if e[0] is None else e[0]) for e in expected if e[1] >= 20)
    drawn = sorted((r["rank"], -r.score, -1 if r.id is None else r.id) for r in got if r["rank"] is not None)
    assert [d[0] for d in drawn] == list(range(1, 20 * len(able) // 100 + 1))
    assert [d[1:] for d in drawn] == able[: len(drawn)]
    empty = resample.resample(df.limit(0), "k", "t", spark.createDataFrame(target, "q string"), "q")
    assert empty.count() == 0 and "rank" in empty.columns
