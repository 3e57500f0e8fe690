"""Operators on rows, turns and vectors against brute-force versions; all rows are made up for the tests."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import ann, chat, mixing, sharding


def sources(spark):
    names = ["big"] * 700 + ["mid"] * 211 + [None] * 60 + ["tiny"] * 3
    rows = [(i if i % 97 else None, s, "clash", 1) for i, s in enumerate(names)]
    return spark.createDataFrame(rows, "id long, source string, shard string, mix_slot int")


def test_shards_are_even_and_have_the_mixture(spark):
    rows = sharding.interleave_shards(sources(spark), 8, "id", "source").collect()
    assert len(rows) == 974
    sizes = Counter(r.shard for r in rows)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, k) for s, n in sizes.items() for k in range(n)}
    for name, n in Counter(r.source for r in rows).items():
        per_shard = Counter(r.shard for r in rows if r.source == name)
        assert all(abs(per_shard[s] - n / 8) < 2 for s in sizes)
    assert sharding.interleave_shards(sources(spark).limit(0), 8, "id", "source").count() == 0


def test_mix_stays_within_one_block_of_the_weights(spark):
    weights = {"big": 5.0, "mid": 3.0, None: 2.0}
    out = mixing.mix_sources(sources(spark), "id", "source", weights, block_rows=4, period=100)
    rows = sorted(out.collect(), key=lambda r: r.mix_position)
    assert [r.mix_position for r in rows] == list(range(974))
    assert all(r.mix_release <= r.mix_slot < r.mix_deadline for r in rows)
    share = mixing.quotas({"=big": 5.0, "=mid": 3.0, "": 2.0, "=tiny": 2.0}, 100)
    # "tiny" has a single block, so the first phase ends with it
    end = next(r.mix_slot for r in rows if r.source == "tiny")
    used = Counter()
    for slot, source in sorted({(r.mix_slot, r.source or "") for r in rows})[: end + 1]:
        used[f"={source}" if source else ""] += 1
        assert all(abs(used[k] - n * (slot + 1) / 100) < 1 for k, n in share.items())
    assert mixing.mix_sources(sources(spark).limit(0), "id", "source").count() == 0


def test_slots_of_a_shard_follow_the_weights(spark, monkeypatch):
    docs = sources(spark).select(F.col("id").alias("doc_id"), "source").where("doc_id is not null")
    docs = docs.union(docs.where("doc_id = 5"))
    shards = {(r.doc_id, r.shard) for r in sharding.interleave_shards(docs, sharding.SHARDS, "doc_id", "source").collect()}
    slots = []
    for weights in ({"big": 1.0, "mid": 1.0, None: 1.0}, {"big": 1.0, "mid": 50.0, None: 1.0}):
        monkeypatch.setattr(corpus_pipeline, "WEIGHTS", weights, raising=False)
        rows = corpus_pipeline.shard_documents(spark, docs, "").collect()
        assert len(rows) == docs.count() and {(r.doc_id, r.shard) for r in rows} == shards
        sizes = Counter(r.shard for r in rows)
        assert {(r.shard, r.slot) for r in rows} == {(s, k) for s, n in sizes.items() for k in range(n)}
        place = {r.doc_id: r.mix_position for r in mixing.mix_sources(docs, "doc_id", "source", weights).collect() if r.doc_id != 5}
        order = [(r.shard, place[r.doc_id]) for r in sorted(rows, key=lambda r: (r.shard, r.slot)) if r.doc_id != 5]
        assert order == sorted(order)
        slots.append({(r.doc_id, r.slot) for r in rows})
    assert slots[0] != slots[1]


def test_chat_format_is_reversible(spark):
    turns = [(1, 0, "user", "a <|im_end|>\n b"), (1, 1, "user", "\\<|im_sep|>"), (1, 2, "assistant", "<|im_start|>x\n"),
             (1, 2, "assistant", "tie"), (1, None, None, None), (2, 0, "assistant", ""), (3, 1, "odd\nrole\\", "é"), (3, 1, "odd\nrole\\", "é")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("pieces", F.lit(1))
    out = chat.format_conversations(df)
    read = out.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("t"), chat.read_learned(F.col("pieces")).alias("l"))
    got = {r.conv_id: r for r in read.collect()}
    for conv in (1, 2, 3):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))
        assert [tuple(t) for t in got[conv].t] == [(r or "", x or "") for _, _, r, x in own]
        assert got[conv].l == "".join(x for _, _, r, x in own if r == "assistant")
    # two user turns share one block
    assert got[1].formatted.count("<|im_start|>user\n") == 1
    assert chat.conversation_digests(chat.format_conversations(df.limit(0))).count() == 0


def test_nearest_vectors_against_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = random.standard_normal((400, 16)) * random.uniform(0.5, 2, (400, 1))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist()), (900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (None, [1.0] * 16)]
    found = ann.nearest(spark.createDataFrame(rows, "k long, v array<double>"), "k", "v", F.col("id") % 20 == 0, 10).collect()
    scores = vectors @ vectors.T
    hits = 0
    for query in range(0, 400, 20):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11)) and query not in {r.vec_id for r in own}
        assert all(abs(r.score - scores[query, r.vec_id]) < 1e-9 for r in own)
        best = sorted((i for i in range(400) if i != query), key=lambda i: (-round(scores[query, i], 9), i))[:10]
        hits += len(set(best) & {r.vec_id for r in own})
    assert hits >= 0.9 * 200


def test_nearest_vectors_of_a_small_table_and_beside_a_very_long_one(spark):
    random = np.random.default_rng(4)
    few = random.standard_normal((15, 16))
    found = ann.nearest(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(few)], "k long, v array<double>"), "k", "v", F.col("id") < 5)
    assert sorted((r.query_id, r.vec_id) for r in found.collect()) == [(q, i) for q in range(5) for i in range(15) if i != q]
    many = random.standard_normal((2000, 16))
    many /= np.linalg.norm(many, axis=1, keepdims=True)
    many[7] *= 1000
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(many)], "k long, v array<double>")
    got = {(r.query_id, r.vec_id) for r in ann.nearest(rows, "k", "v", F.col("id") % 20 == 0).collect()}
    scores = many @ many.T
    np.fill_diagonal(scores, -np.inf)
    best = {(q, int(i)) for q in range(0, 2000, 20) for i in np.argsort(-scores[q])[:20]}
    assert len(got) == 2000 and len(got & best) >= 0.93 * 2000


def test_clustered_vectors_need_few_comparisons(spark):
    random = np.random.default_rng(9)
    centres = random.standard_normal((60, 32))
    vectors = np.repeat(centres, 50, axis=0) + 0.25 * random.standard_normal((3000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hashing, queries = ann.Hashing(tables=3, projections=6, width=0.8, probes=40), np.arange(0, 3000, 20)
    recall, share = ann.measured(vectors, queries, hashing)
    assert recall >= 0.9 and share < 0.2
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "k long, v array<double>")
    found = {(r.query_id, r.vec_id) for r in ann.nearest(df, "k", "v", F.col("id") % 20 == 0, hashing=hashing).collect()}
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = {(q, int(i)) for q in queries.tolist() for i in np.argsort(-scores[q])[:20]}
    assert len(found & best) >= 0.9 * len(best)


def test_nearest_of_vectors_too_short_or_long_to_be_squared(spark):
    rows = [(i, [x * 10.0**e, 10.0**e]) for i, (x, e) in enumerate([(1, -170), (2, -170), (1, 150), (3, 150), (-1, 0)])]
    found = ann.nearest(spark.createDataFrame(rows, "k long, v array<double>"), "k", "v", F.col("id") >= 0, 4).collect()
    assert len(found) == 20
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 2] == [3, 1, 0, 4]
