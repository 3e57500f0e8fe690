"""Periodic runs of words, found on a grammar of the text.

A run is a stretch of words that repeats with a period (words one period apart are equal), holds at least two periods
and ``LEAST_WORDS`` words, and cannot be extended.  Word ids are compressed by Re-Pair: the most frequent pairs of
neighbouring symbols become new symbols until one symbol is left per text.  Any run crosses the middle of the smallest
symbol that covers it, so it is enough to look for runs across the middle of each *distinct* symbol once, to move them
to all places where the symbol stands, and to keep the longest of those that lie inside each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12
#: Bytes of text that are compressed together, unless one text has more.
BATCH_BYTES = 2_000_000
ODD = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start:long,length:long,period:long>>"


def _names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Small numbers for pairs of small numbers: equal if and only if the pairs are."""
    return np.unique(left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right, return_inverse=True)[1]


def repetitive(codes: np.ndarray, text: np.ndarray, least: int) -> np.ndarray:
    """Texts in which some ``least / 2`` words stand twice; no other text can have a run of ``least`` words."""
    window = (least + 1) // 2
    count = len(codes) - window + 1
    if count < 2:
        return np.zeros(0, np.int64)
    # equal windows always get equal hashes; texts that are kept needlessly cost time only
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * ODD
    mixed ^= mixed >> np.uint64(31)
    hashes = text[:count].astype(np.uint64)
    for i in range(window):
        hashes = hashes * ODD + mixed[i : i + count]
    inside = np.flatnonzero(text[:count] == text[window - 1 :])
    order = inside[np.argsort(hashes[inside])]
    return np.unique(text[order[1:][hashes[order[1:]] == hashes[order[:-1]]]])


class Windows:
    """Names of all windows of 1, 2, 4 ... words, to measure how far two places agree."""

    def __init__(self, codes: np.ndarray, longest: int):
        self.names = [codes]
        while 2 ** len(self.names) <= longest:
            half = 2 ** (len(self.names) - 1)
            self.names.append(_names(self.names[-1][:-half], self.names[-1][half:]))

    def agree(self, at: np.ndarray, period: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Longest stretch around ``at`` whose words equal those one period on, all of it inside ``low`` to ``high``."""
        first, last = at.copy(), at.copy()
        for level in range(len(self.names) - 1, -1, -1):
            names, width = self.names[level], 2**level
            end = len(names) - 1
            for _ in range(2 if level == len(self.names) - 1 else 1):
                same = (last + period + width <= high) & (names[np.minimum(last, end)] == names[np.minimum(last + period, end)])
                last += same * width
                start = np.maximum(first - width, 0)
                same = (first - width >= low) & (names[np.minimum(start, end)] == names[np.minimum(start + period, end)])
                first -= same * width
        return first, last


class Grams:
    """All places of each window of three words."""

    def __init__(self, codes: np.ndarray):
        pairs = _names(codes[:-1], codes[1:])
        name = _names(pairs[:-1], codes[2:])
        self.size = len(codes)
        self.sorted = np.sort(name * self.size + np.arange(len(name)))
        self.name = name
        self.often = np.bincount(name)[name] > 1

    def others(self, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row number and place of every window between ``low`` and ``high`` that equals the one at ``at``."""
        rows = np.flatnonzero((at >= low) & (at + 3 <= high))
        rows = rows[self.often[at[rows]]]
        base = self.name[at[rows]] * self.size
        first = np.searchsorted(self.sorted, base + low[rows])
        counts = np.searchsorted(self.sorted, base + high[rows] - 3, "right") - first
        rows, begin = np.repeat(rows, counts), np.repeat(first - np.cumsum(counts) + counts, counts)
        places = self.sorted[begin + np.arange(len(rows))] % self.size
        other = places != at[rows]
        return rows[other], places[other]


def crossing_runs(windows: Windows, grams: Grams, low: np.ndarray, middle: np.ndarray, high: np.ndarray, least: int):
    """Runs inside each stretch ``low`` to ``high`` that hold words on both sides of its ``middle``.

    Of such a run, the words that recur one period on number at least ``least / 2`` and lie around the middle or one
    period before it.  So the three words before or after the middle stand a period away as well.
    """
    found = []
    for anchor in (middle, middle - 3):
        rows, other = grams.others(anchor, low, high)
        here = anchor[rows]
        period = np.abs(other - here)
        first, last = windows.agree(np.minimum(other, here), period, low[rows], high[rows])
        end = last + period
        run = (end - first >= np.maximum(least, 2 * period)) & (first < middle[rows]) & (end > middle[rows])
        found.append(np.stack([rows[run], first[run], end[run], period[run]]))
    rows, first, end, period = np.concatenate(found, axis=1)
    # a stretch with a period also has the multiples of it
    order = np.lexsort((period, end, first, rows))
    rows, first, end, period = (x[order] for x in (rows, first, end, period))
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (first[1:] != first[:-1]) | (end[1:] != end[:-1])
    return rows[new], first[new], end[new], period[new]


def replace_pairs(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that one step of Re-Pair replaces: the places of their first symbols, and a number for each distinct pair.

    A pair is replaced where it is more frequent than the pairs that overlap it.  Stretches of one pair, and of pairs
    that occur once, are replaced at every other place.
    """
    places = np.flatnonzero(text[:-1] == text[1:])
    keys = symbols[places].astype(np.int64) * (int(symbols.max()) + 1) + symbols[places + 1]
    _, pair, counts = np.unique(keys, return_inverse=True, return_counts=True)
    rank = np.where(counts > 1, counts * len(counts) + np.arange(len(counts)), 0)[pair]
    starts = np.ones(len(places), bool)
    starts[1:] = (rank[1:] != rank[:-1]) | (np.diff(places) > 1)
    first = np.flatnonzero(starts)
    value = rank[first]
    joined = np.zeros(len(first) + 1, bool)
    joined[1:-1] = np.diff(places)[first[1:] - 1] == 1
    top = np.ones(len(first), bool)
    top[1:] &= ~joined[1:-1] | (value[1:] > value[:-1])
    top[:-1] &= ~joined[1:-1] | (value[:-1] > value[1:])
    stretch = np.cumsum(starts) - 1
    chosen = top[stretch] & ((np.arange(len(places)) - first[stretch]) % 2 == 0)
    return places[chosen], pair[chosen]


def find_runs(codes: np.ndarray, text: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs of word ids ``codes``, whose texts are numbered in ascending order by ``text``."""
    if len(codes) < least:
        return tuple(np.zeros((3, 0), np.int64))
    windows, grams = Windows(codes, int(np.bincount(text).max())), Grams(codes)
    symbols, owner = codes, text
    begin, end = np.arange(len(codes)), np.arange(len(codes)) + 1
    found = []
    while (owner[:-1] == owner[1:]).any():
        places, pair = replace_pairs(symbols, owner)
        pair = np.unique(pair, return_index=True, return_inverse=True)
        sample, kind = places[pair[1]], pair[2]
        long = end[sample + 1] - begin[sample] >= least
        rows, first, last, period = crossing_runs(
            windows, grams, begin[sample[long]], end[sample[long]], end[sample[long] + 1], least
        )
        # from the sampled place of a symbol to all its places
        rows = np.flatnonzero(long)[rows]
        order = np.argsort(kind, kind="stable")
        counts = np.bincount(kind, minlength=len(sample))
        starts = np.cumsum(counts) - counts
        copies = counts[rows]
        run = np.repeat(np.arange(len(rows)), copies)
        nth = np.arange(len(run)) - np.repeat(np.cumsum(copies) - copies, copies)
        moved = begin[places[order[starts[rows][run] + nth]]] - begin[sample][rows][run]
        found.append(np.stack([first[run] + moved, last[run] + moved, period[run]]))
        symbols = symbols.astype(np.int64)
        symbols[places] = int(symbols.max()) + 1 + kind
        end = end.copy()
        end[places] = end[places + 1]
        stays = np.ones(len(symbols), bool)
        stays[places + 1] = False
        symbols, owner, begin, end = symbols[stays], owner[stays], begin[stays], end[stays]
        symbols = np.unique(symbols, return_inverse=True)[1]
    first, last, period = np.concatenate(found, axis=1)
    order = np.lexsort((-last, first, period))
    first, last, period = first[order], last[order], period[order]
    # within a period, a run that ends no later than an earlier one lies inside it
    reach = last + period * len(codes)
    keep = np.ones(len(first), bool)
    keep[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    order = np.lexsort((period[keep], first[keep]))
    return first[keep][order], last[keep][order], period[keep][order]


def collapse(texts: list[bytes], least: int = LEAST_WORDS) -> tuple[list[int], list[list[dict]], list[bytes]]:
    """Number of words, runs, and words outside repeated periods, of every text."""
    words = [text.split() for text in texts]  # of bytes, so at ASCII white space only
    sizes = np.array([len(w) for w in words])
    codes = pa.array([word for own in words for word in own], pa.binary()).dictionary_encode().indices.to_numpy()
    text = np.repeat(np.arange(len(texts)), sizes)
    offsets = np.cumsum(sizes) - sizes
    some = np.isin(text, repetitive(codes, text, least))
    places = np.flatnonzero(some)
    first, last, period = find_runs(codes[some], text[some], least)
    runs, kept = [[] for _ in texts], [None] * len(texts)
    if len(first):
        first, last = places[first], places[last - 1] + 1
        for a, b, p, t in zip(first.tolist(), last.tolist(), period.tolist(), text[first].tolist()):
            runs[t].append({"start": a - int(offsets[t]), "length": b - a, "period": p})
    for t, own in enumerate(runs):
        if own:
            edge = np.zeros(sizes[t] + 1, np.int64)
            np.add.at(edge, [r["start"] + r["period"] for r in own], 1)
            np.add.at(edge, [r["start"] + r["length"] for r in own], -1)
            words[t] = [words[t][i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
        kept[t] = b" ".join(words[t])
    return sizes.tolist(), runs, kept


def _collapse_batches(least: int):
    def run(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            first = size = 0
            for i, text in enumerate([*texts, None]):
                if i > first and (text is None or size + len(text) > BATCH_BYTES):
                    n_words, runs, kept = collapse(texts[first:i], least)
                    types = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, i - first), pa.array(n_words, pa.int64()), pa.array(runs, types), pa.array(kept, pa.binary()).cast(pa.string())],
                        ["id", "n_words", "runs", "collapsed"],
                    )
                    first, size = i, 0
                size += len(text or b"")

    return run


def collapse_runs(df: DataFrame, id_col: str, text_col: str, least_words: int = LEAST_WORDS) -> DataFrame:
    """``id``, ``n_words``, ``runs`` and ``collapsed`` for every row of ``df``.

    Words are stretches without ASCII white space, numbered from 0.  ``runs`` lists each run's first word, number of
    words and smallest period, in that order.  ``collapsed`` holds the text's words, joined by one blank, without those
    that repeat an earlier period of a run.  NULL texts have no words; NULL ids stay NULL; rows that repeat each get their
    own result; an empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    docs = df.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    return docs.mapInArrow(_collapse_batches(least_words), f"id long, n_words long, runs {RUNS}, collapsed string")


def longest_run(runs: Column) -> Column:
    """The run with most words, ties to the smaller start, then the smaller period; NULL if there is none."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("below"))))
    return F.when(best.isNotNull(), F.struct((-best["before"]).alias("start"), best["length"].alias("length"), (-best["below"]).alias("period")))


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per document of :func:`collapse_runs`: number of runs, the longest run, and digests of all runs and of the rest."""
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    top = collapsed.withColumn("top", longest_run(F.col("runs")))
    return top.select(
        "id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
