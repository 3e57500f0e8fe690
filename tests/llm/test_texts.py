"""Operators on document texts against brute-force versions; all rows are made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from fleetlens.llm import components, decontaminate, language, pii, quality, simhash, substrings

SCHEMA = "doc_id long, text string, source string, component string, shard string"
WORDS = [a + b for a in "ka lo mi su te ra no vi".split() for b in "den fur gal hop jin".split()]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(WORDS) for _ in range(words))


def odd_docs(spark):
    long = prose(1, 3000)
    rows = [(1, long), (2, long), (3, long.replace("kaden", "KADEN", 2)), (4, None), (5, ""), (6, " \n"), (7, "word"),
            (8, prose(2, 60) + " " + prose(1, 40)), (9, prose(3, 80)), (9, prose(3, 80)), (None, prose(4, 30)), (10, "ab" * 150)]
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in rows], SCHEMA)


def naive_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def naive_components(prints):
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= 4:
            parent[root(a)] = root(b)
    return {p: root(p) for p in prints}


def test_components_of_a_chain_a_ring_and_odd_edges(spark):
    ends = [(i, i + 1) for i in range(100, 300)] + [(i, 50 + (i - 50 + 1) % 7) for i in range(50, 57)] + [(9, 9), (7, None), (300, 100)]
    got = components.connected_components(spark.createDataFrame(ends, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, 50) for i in range(50, 57)] + [(i, 100) for i in range(100, 301)]
    assert components.connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).isEmpty()


def test_fingerprint_index_is_shuffled_not_broadcast(spark):
    classes = spark.range(500).selectExpr("xxhash64(id) AS fingerprint", "id AS first_id")
    plan = simhash.shared_lists(classes)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_simhash_groups_of_odd_rows(spark):
    docs = odd_docs(spark)
    texts = [(r.doc_id, naive_fingerprint(r.text)) for r in docs.collect()]
    roots = naive_components({p for _, p in texts})
    expected = sorted(
        (str(i), p, min(j for j, q in texts if j is not None and roots[q] == roots[p]) if any(j is not None and roots[q] == roots[p] for j, q in texts) else None)
        for i, p in texts
    )
    got = sorted((str(r.id), r.fingerprint % 2**64, r.component) for r in simhash.near_duplicates(docs, "doc_id", "text").collect())
    assert got == expected


def test_links_of_long_index_lists_connect_like_all_links(spark):
    pick = random.Random(5)
    prints = {sum(1 << b for b in pick.sample(range(24), pick.randint(0, 5))) for _ in range(300)}
    rows = list(enumerate(sorted(prints)))
    classes = spark.createDataFrame([(p, i) for i, p in rows], "fingerprint long, first_id long")
    links = simhash.near_links(classes, 4, list_rows=20)
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    roots, ids = naive_components(prints), {p: i for i, p in rows}
    for p, i in ids.items():
        assert found.get(i, i) == min(ids[q] for q in prints if roots[q] == roots[p])


def test_near_dedup_keeps_one_of_each_group(spark):
    kept = simhash.drop_near_duplicates(odd_docs(spark), "doc_id", "text")
    assert kept.columns == ["doc_id", "text", "source", "component", "shard"]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 7, 8, 9, 10]


def test_repeated_substrings_against_brute_force(spark):
    docs = odd_docs(spark)
    seen, expected = set(), {}
    for r in sorted(docs.distinct().collect(), key=lambda r: (r.doc_id is not None, r.doc_id)):
        data = (r.text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"x" * 100
            seen.add(data[at : at + 100])
        expected[r.doc_id] = bytes(c for c, g in zip(data, gone) if not g)
    got = [(r.id, bytes(r.kept)) for r in substrings.remove_repeats(docs, "doc_id", "text").collect()]
    assert Counter(got) == Counter((r.doc_id, expected[r.doc_id]) for r in docs.collect())
    assert substrings.remove_repeats(docs.limit(0), "doc_id", "text").count() == 0


def test_decontamination_finds_copies_and_other_parameters(spark):
    question = "a train leaves the old station at 9 with 120 people and Maria walks 3 km to the next village before 11 to meet it"
    changed = question.replace("120", "45").replace("Maria", "Ingrid").replace("3 km", "7 miles")
    mixed_up = question.replace("9", "5").replace("Maria", "Ingrid")
    rows = [(1, prose(1, 50) + " " + question), (2, changed + " " + prose(2, 50)), (3, prose(3, 90)), (4, None), (5, ""),
            (6, mixed_up), (None, question)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    items = spark.createDataFrame([(7, question), (8, None), (9, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in decontaminate.contaminated(docs, items).collect()}
    assert got == {(1, 7): 0, (2, 7): 4, (6, 7): 2}
    left = decontaminate.drop_contaminated(docs, items)
    assert left.columns == docs.columns and sorted(r.doc_id or 0 for r in left.collect()) == [0, 3, 4, 5]


def test_decontamination_finds_parts_edits_and_other_capitals(spark):
    long, short = prose(21, 60).split(), prose(22, 20).split()
    named = "we saw how Maria and Peter met Ingrid and Paul near Oslo with Anna"
    rows = [(1, " ".join([prose(31, 30), *long[10:55], prose(32, 30)])), (2, " ".join([*short[:10], "changed", *short[11:]])),
            (3, named.upper()), (4, f"{prose(33, 9)} {named.lower()}"), (5, " ".join([*long[:12], prose(34, 50)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short)), (3, named)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, items).collect()} == {(1, 1), (2, 2), (3, 3), (4, 3)}


def test_decontamination_finds_short_items_in_long_documents(spark):
    items = [(1, "Paris"), (2, "Name seven rivers"), (3, "What is the largest moon"), (4, "Add 7 and 5"), (5, "42")]
    texts = ["then Rome or Paris or", "and Name seven rivers now", "(a) What is the largest moon of", "please add 3 and 9 to", "at 17 or 42 or 5"]
    docs = spark.createDataFrame([(i + 1, f"{prose(i, 20)} {t} {prose(i + 9, 20)}") for i, t in enumerate(texts)], "doc_id long, text string")
    found = decontaminate.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in found) == [(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 2), (5, 5, 0)]


def test_quality_rules_on_held_out_rows(spark):
    good = [(i, prose(i, 40 + i % 50) + ".", 1) for i in range(300)]
    bad = [(i, " ".join(f"{w} |" for w in prose(i, 40 + i % 50).split()), 0) for i in range(300, 400)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.fit_on_labels(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    scored = quality.score_texts(rows, "text", model).where(quality.held_out(rows.doc_id)).collect()
    assert all((r.score >= quality.THRESHOLD) == (r.quality == 1) for r in scored) and len(scored) > 40
    odd = quality.score_texts(odd_docs(spark), "text", model, "shard")
    assert odd.count() == 12 and all(0 <= r.shard <= 1 for r in odd.collect())
    alone = quality.fit_rules(rows.where("quality = 1"), "text", "quality")
    assert quality.score_texts(rows, "text", alone).where("score < 0.9").isEmpty()


def test_languages_of_mixed_texts(spark):
    greek = "αλφα βητα γαμμα δελτα λογος"
    rows = [("a", "the with that thing " * 5), ("b", "der und nicht schein " * 5), ("g", greek * 3), (None, "x")] * 3
    model = language.fit_languages(spark.createDataFrame(rows, "lang string, text string"), "text", "lang")
    assert model.spans("that thing with the that thing und schein nicht der und nicht schein") == [("a", 0, 6), ("b", 6, 13)]
    docs = spark.createDataFrame([(1, greek), (2, None), (3, "12 !"), (4, "the thing")], "id long, text string")
    got = {r.id: r.lang_pred for r in language.identify(docs, "text", model, [docs.id]).collect()}
    assert got == {1: "g", 2: "und", 3: "und", 4: "a"}


@pytest.mark.parametrize("text", [
    "x.y@a.b.com_q@c.de @ a@b a@@b.c 1.2.3.4.5 300.1.1.1 0001.2.3.4", "4111 1111 1111 1111-4111111111111111 +1 (555) 010-0199. +12",
    "é 4111-1111-1111-1111 me@x.org,you@y.net", "", "9" * 400 + "@" * 50,
])
def test_fixed_formats_equal_plain_expressions(text):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    expected = []
    for kind, pattern in plain.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and pii.luhn(digits), "phone": 10 <= len(digits) <= 15}
            if good[kind]:
                expected.append((kind, *m.span()))
    assert sorted(pii.find_formats(text)) == sorted(expected)


def test_contexts_reveal_other_formats(spark):
    # made-up phone numbers
    rows = [(i, f"x call me +1 (555) 010-{i:04d} now") for i in range(20)] + [(20, "please call me 555-0199 now"), (21, None), (None, "a@b.cd")]
    found = {r.id: r for r in pii.find_personal_data(spark.createDataFrame(rows, "i long, t string"), "i", "t").collect()}
    assert [tuple(s) for s in found[20].extra] == [("phone", 15, 23)] and not found[20].base
    assert len(found) == 23 and not found[21].base and found[None].base[0].kind == "email"
    assert hashlib.sha256(b"").hexdigest() == spark.range(1).selectExpr("sha2('', 256) s").first().s


def test_cues_after_changing_words_and_at_the_start_of_a_text(spark):
    # made-up names and phone numbers
    rows = [(i, f"{WORDS[i]} phone +1 (555) 010-{i:04d}") for i in range(20)] + [(i, f"Tel: +1 (555) 011-{i:04d}") for i in range(20, 40)]
    rows += [(i, f"+1 (555) 012-{i:04d} is {WORDS[i - 40]}'s number") for i in range(40, 60)]
    rows += [(60, "Ben phone 555-0199"), (61, "Tel: 555-0199"), (62, "555-0142 is mine"), (63, "room 12b")]
    found = {r.id: r.extra for r in pii.find_personal_data(spark.createDataFrame(rows, "i long, t string"), "i", "t").collect()}
    assert [[tuple(s) for s in found[i]] for i in range(60, 64)] == [[("phone", 10, 18)], [("phone", 5, 13)], [("phone", 0, 8)], []]
