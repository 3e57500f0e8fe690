"""Token files: exact round trip, and boundaries against plain numbers; all texts are made up for the tests."""

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import elias_fano, tokens


@pytest.mark.parametrize("top", [0, 3, 5_000, 2**40, 2**64 - 1])
def test_any_range_of_an_elias_fano_sequence_comes_back(top):
    draw = np.random.default_rng(1)
    for count in (0, 1, 7, 512, 513, 3000):
        values = np.sort(draw.integers(0, top, count, np.uint64, endpoint=True))
        data = b"ahead" + elias_fano.encode(values) + b"behind"
        read = elias_fano.Sequence(data, 5)
        assert read.count == count and data[read.end :] == b"behind"
        assert (read.select(0, count) == values).all()
        for first, last in draw.integers(0, count + 1, (20, 2)).tolist():
            assert (read.select(first, last) == values[first:last]).all()
    # about two bits and the low bits for each value
    assert len(elias_fano.encode(np.arange(0, 10**8, 1000, dtype=np.uint64))) < 100_000 * 13 / 8


TEXTS = ["plain words twice, plain words", "  two  blanks \n x ", "", None, "'s it's\t   y", "\x1c a 　b", "中文 字 é", "x" * 3000, " ", "a " * 5000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_give_back_the_ids_of_whole_texts(spark, scratch, name, monkeypatch):
    monkeypatch.setattr(tokens, "IDS_AT_ONCE", 50)
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [(i * 10**17 - 5 * 10**17, text, "clash") for i, text in enumerate(TEXTS)]
    rows += [(None, "first", ""), (None, None, ""), (3, "twice", ""), (3, "twice", "")]
    df = spark.createDataFrame(rows, "k long, t string, ids string")
    tokens.write_tokens(df.repartition(3), "k", "t", file, f"{scratch}/out", end_id=1)
    got = sorted(tokens.read_tokens(spark, f"{scratch}/out").collect(), key=lambda r: r.start)
    keys = [r.id for r in got]
    assert keys == sorted((r[0] for r in rows), key=lambda k: (k is not None, k or 0))
    plain, place, found = Tokenizer.from_file(file), 0, []
    for row in got:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == place and ids[-1] == 1
        place += len(ids)
        found.append((row.id, tuple(ids[:-1])))
    assert Counter(found) == Counter((k, tuple(plain.encode(t or "", add_special_tokens=False).ids)) for k, t, _ in rows)


def test_an_empty_table_gives_a_folder_without_documents(spark, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens.write_tokens(spark.createDataFrame([], "k long, t string"), "k", "t", file, f"{scratch}/out")
    assert tokens.read_tokens(spark, f"{scratch}/out").count() == 0
