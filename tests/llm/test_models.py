"""Learned operators against plain versions of what they compute, and on empty tables and very long texts."""

import math
import random
import re
from itertools import product

import pandas as pd
import pytest

from fleetlens.llm import decontaminate, language, pii, quality
from tests.llm.test_texts import prose


def test_language_path_is_the_best_of_all_paths():
    speech = {"a": "the with that thing then", "b": "der und nicht schein dann", "c": "les avec que chose puis"}
    counts = pd.concat(language.trigram_counts([pd.DataFrame({"lang": list(speech), "text": [t * 5 for t in speech.values()]})]))
    model = language.LanguageModel(counts)
    pick = random.Random(3)
    words = " ".join(speech.values()).split()

    def gain(scores, path):
        changes = sum(p != q for p, q in zip(path, path[1:]))
        return sum(float(row[k]) for row, k in zip(scores, path)) - language.SWITCH_PENALTY * changes

    switched = 0
    for _ in range(60):
        start, other = pick.sample(sorted(speech), 2)
        text = " ".join(pick.choice(speech[start].split()) for _ in range(4))
        text += " " + " ".join(pick.choice([*speech[other].split() * 3, *words]) for _ in range(4))
        scores, found = model.word_scores(text), model.label_words(text).tolist()
        best = max(gain(scores, path) for path in product(range(3), repeat=len(scores)))
        assert len(found) == 8 and gain(scores, found) == pytest.approx(best, abs=1e-4)
        switched += len(set(found)) > 1
    assert switched > 5


def plain_statistics(text: str) -> dict[str, float]:
    marks = re.sub(r"[A-Za-z0-9\s]+", "", text)
    lines, chars, gaps = text.split("\n"), len(text), text.count(" ") + 1
    share = lambda n: n / max(chars, 1)
    return {
        "log_chars": math.log1p(chars), "mark_share": share(len(marks)),
        "rare_mark_share": share(len(re.sub(r"[.,;:'\"()!?|-]+", "", marks))),
        "bar_share": share(marks.count("|")), "shout_share": share(marks.count("!")),
        "upper_share": share(len(re.findall("[A-Z]", text))), "digit_share": share(len(re.findall("[0-9]", text))),
        "word_chars": chars / gaps, "stuck_words": len(re.findall(r"(?<!\S)(\S++) \1(?!\S)", text)) / gaps,
        "line_chars": chars / len(lines), "repeated_lines": 1 - len(set(lines)) / len(lines),
    }


def test_compiled_quality_rules_equal_plain_rules(spark):
    pick = random.Random(5)
    texts = ["", "a", "so so so so", "one line\none line\nlast\n"]
    texts += ["".join(pick.choice("ab cd EF 12 |!#.\n") for _ in range(pick.randint(1, 300))) for _ in range(200)]
    known = [plain_statistics(t) for t in texts]
    rules = []
    for _ in range(40):
        names = pick.sample(sorted(known[0]), 2)
        # limits lie between values, so the last digit of a share decides nothing
        limits = [(n, pick.choice(["<=", ">"]), pick.choice(known)[n] + 1e-9) for n in names]
        rules.append((tuple(limits), pick.uniform(-1, 1)))
    model = quality.RuleModel(0.3, tuple(rules))
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for row in quality.score_texts(rows, "text", model).collect():
        s = known[row.i]
        total = 0.3 + sum(w for limits, w in rules if all(s[n] <= x if side == "<=" else s[n] > x for n, side, x in limits))
        assert row.score == pytest.approx(1 / (1 + math.exp(-total)), rel=1e-9), texts[row.i]


def test_decontamination_against_sets_of_windows(spark):
    """Documents with nearly all windows of an item are found, those without any are left alone."""
    pick = random.Random(8)
    items = [(i, prose(100 + i, pick.randint(15, 60))) for i in range(12)]
    docs = []
    for i in range(150):
        words = prose(1000 + i, pick.randint(0, 120)).split()
        if i % 3 == 0:
            copied = pick.choice(items)[1].split()
            at = pick.randint(0, len(words))
            words[at:at] = copied[pick.randint(0, 1) :]
        docs.append((i, " ".join(words)))
    windows = lambda text: {tuple(text.split()[k : k + 5]) for k in range(len(text.split()) - 4)}
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(*frames).collect()}
    seen = 0
    for i, text in docs:
        for item, question in items:
            share = len(windows(text) & windows(question)) / len(windows(question))
            assert (i, item) in found if share >= 0.8 else share > 0 or (i, item) not in found
            seen += share >= 0.8
    assert seen >= 50


def test_very_long_texts_and_empty_tables(spark):
    question = prose(77, 30)
    # a made-up address at the end of a long text
    long = f"{prose(7, 150_000)} {question} me@x.org"
    docs = spark.createDataFrame([(1, long), (2, prose(9, 40))], "doc_id long, text string")
    items = spark.createDataFrame([(5, question)], "item_id long, text string")
    labelled = spark.createDataFrame([("a", prose(1, 500)), ("b", "der und nicht schein")], "lang string, text string")
    model, rules = language.fit_languages(labelled, "text", "lang"), quality.RuleModel(0.0, (((("log_chars", ">", 13.0),), 5.0),))
    assert [(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, items).collect()] == [(1, 5)]
    assert {r.doc_id: r.lang_pred for r in language.identify(docs, "text", model, [docs.doc_id]).collect()} == {1: "a", 2: "a"}
    base = {r.id: [tuple(s) for s in r.base] for r in pii.find_personal_data(docs, "doc_id", "text").collect()}
    assert base == {1: [("email", len(long) - 8, len(long))], 2: []}
    assert [r.doc_id for r in quality.score_texts(docs, "text", rules).where("score > 0.9").collect()] == [1]

    none = docs.limit(0)
    unlearned = language.fit_languages(labelled.limit(0), "text", "lang")
    assert [r.lang_pred for r in language.identify(docs, "text", unlearned, [docs.doc_id]).collect()] == ["und", "und"]
    for result in (decontaminate.contaminated(none, items), decontaminate.contaminated(docs, items.limit(0)),
                   language.identify(none, "text", model, [none.doc_id]), pii.find_personal_data(none, "doc_id", "text"),
                   quality.score_texts(none, "text", rules)):
        assert result.count() == 0
