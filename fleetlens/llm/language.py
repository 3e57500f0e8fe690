"""Language identification of mixed-language texts.

Every word gets a score per language from byte trigrams; languages that never use the word's script are ruled
out.  A Viterbi search with a penalty for switching labels the words, so one odd word does not break a span,
and the language with most words is the text's language.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.quality import held_out
from fleetlens.session import table_path

#: Texts per language, on average, that trigram counts are taken from.
SAMPLE_TEXTS = 2_000
TRIGRAM_BITS = 16
#: Log-likelihood that a change of language costs.
SWITCH_PENALTY = 20.0
#: Least share of a language's words in a script that makes the language a candidate for it.
SCRIPT_SHARE = 0.01
#: Bytes scored at once, which bounds the memory that a very long text takes.
PIECE = 1 << 20

#: Scripts by the first byte of a letter in UTF-8: (first, last, script); anything else is script 0.
SCRIPTS = (
    (0x41, 0xCB, 1),  # Latin
    (0xCD, 0xCF, 2),  # Greek
    (0xD0, 0xD4, 3),  # Cyrillic
    (0xD5, 0xD7, 4),  # Armenian, Hebrew
    (0xD8, 0xDD, 5),  # Arabic, Syriac
    (0xE0, 0xE1, 6),  # scripts of India and South-East Asia, Georgian, Ethiopic
    (0xE3, 0xE9, 7),  # Kana, Han
    (0xEA, 0xED, 8),  # Hangul
)
SCRIPT_OF = np.zeros(256, np.int64)
for _first, _last, _script in SCRIPTS:
    SCRIPT_OF[_first : _last + 1] = _script

#: Lower case for ASCII letters, a space for all other ASCII characters, other bytes as they are.
FOLDED = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def word_features(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram numbers of ``text``, where each word starts among them, and each word's script.

    A word is a run of letters and includes the space after it; one space stands before the text.
    """
    folded = FOLDED[np.frombuffer(b" " + text + b"  ", np.uint8)]
    letter = folded != 32
    starts = np.flatnonzero(letter[1:] & ~letter[:-1])
    wide = folded.astype(np.uint32)
    mixed = (wide[:-2] * 0x9E3779B1 + wide[1:-1] * 0x85EBCA77 + wide[2:] * 0xC2B2AE3D).astype(np.uint32)
    return mixed >> (32 - TRIGRAM_BITS), starts, SCRIPT_OF[folded[starts + 1]]


def pieces(text: str):
    """The UTF-8 bytes of ``text`` in pieces of bounded size."""
    data = text.encode("utf-8", "surrogatepass")
    for at in range(0, len(data), PIECE):
        yield data[at : at + PIECE]


def trigram_counts(frames):
    """(``lang``, ``kind``, ``number``, ``n``): trigrams (kind 0) and scripts of words (kind 1) in each batch."""
    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            grams, scripts = np.zeros(1 << TRIGRAM_BITS, np.int64), np.zeros(16, np.int64)
            for text in texts:
                for piece in pieces(text):
                    numbers, _, script = word_features(piece)
                    grams += np.bincount(numbers, minlength=len(grams))
                    scripts += np.bincount(script, minlength=16)
            for kind, counts in enumerate((grams, scripts)):
                used = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": lang, "kind": kind, "number": used, "n": counts[used]})


class LanguageModel:
    """Trigram scores and scripts of the languages in ``counts`` (``lang``, ``kind``, ``number``, ``n``)."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        size = 1 << TRIGRAM_BITS
        self.scores = np.zeros((size, len(self.languages)), np.float32)
        self.allowed = np.zeros((16, len(self.languages)), bool)
        for k, lang in enumerate(self.languages):
            own = counts[counts["lang"] == lang]
            grams = np.full(size, 0.5)
            seen = own[own["kind"] == 0]
            grams[seen["number"].to_numpy()] += seen["n"].to_numpy()
            self.scores[:, k] = np.log(grams / grams.sum())
            script = own[own["kind"] == 1]
            self.allowed[script["number"].to_numpy(), k] = (script["n"] >= SCRIPT_SHARE * script["n"].sum()).to_numpy()
        self.allowed[~self.allowed.any(axis=1)] = True
        if self.languages:
            self.scores -= self.scores.mean(axis=1, keepdims=True)

    def word_scores(self, text: str) -> np.ndarray:
        out = [np.zeros((0, len(self.languages)), np.float32)]
        for piece in pieces(text):
            numbers, starts, scripts = word_features(piece)
            if len(starts):
                scores = np.add.reduceat(self.scores[numbers], starts, axis=0)
                out.append(np.where(self.allowed[scripts], scores, scores.min(axis=1, keepdims=True) - SWITCH_PENALTY))
        return np.concatenate(out)

    def label_words(self, text: str) -> np.ndarray:
        """Index of the language of each word: the best path with ``SWITCH_PENALTY`` per change."""
        scores = self.word_scores(text)
        if not len(scores):
            return np.zeros(0, np.int64)
        best = int(scores.sum(axis=0).argmax())
        # no stretch of words gains half a penalty by another language, so no change can pay off
        lead = np.cumsum(np.vstack([np.zeros(len(self.languages)), scores - scores[:, best : best + 1]]), axis=0)
        if (lead - np.minimum.accumulate(lead, axis=0)).max() <= SWITCH_PENALTY / 2:
            return np.full(len(scores), best)
        totals, came_from = scores[0].tolist(), []
        for row in scores[1:].tolist():
            top = max(totals)
            leader, floor = totals.index(top), top - SWITCH_PENALTY
            came_from.append([k if t >= floor else leader for k, t in enumerate(totals)])
            totals = [(t if t >= floor else floor) + s for t, s in zip(totals, row)]
        path = [totals.index(max(totals))]
        for back in reversed(came_from):
            path.append(back[path[-1]])
        return np.array(path[::-1])

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """(language, first word, end word) of each stretch of one language."""
        labels = self.label_words(text)
        cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)] if len(labels) else [0]
        return [(self.languages[labels[a]], a, b) for a, b in zip(cuts, cuts[1:])]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language with most words and its share of the words; ``und`` and 0 without any letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return "und", 0.0
        counts = np.bincount(self.label_words(text), minlength=len(self.languages))
        if not counts.any():
            return "und", 0.0
        return self.languages[int(counts.argmax())], float(counts.max() / counts.sum())


def fit_languages(labelled: DataFrame, text_col: str, lang_col: str, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Model of the languages in ``labelled``, from about ``sample_texts`` texts of each, drawn by hash.

    Rows without language or text are left out.  The driver gets one row per language and trigram number.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    part = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    drawn = rows.join(F.broadcast(sizes), "lang").where(part * F.col("n") < sample_texts).select("lang", "text")
    counts = drawn.mapInPandas(trigram_counts, "lang string, kind int, number long, n long")
    return LanguageModel(counts.groupBy("lang", "kind", "number").agg(F.sum("n").alias("n")).toPandas())


def identify(df: DataFrame, text_col: str, model: LanguageModel, keep: list[Column]) -> DataFrame:
    """Columns ``keep`` of every row with ``lang_pred`` and ``score``; NULL or letterless texts are ``und``."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    found = df.select(*keep, predict(F.col(text_col)).alias("_p"))
    return found.select("*", "_p.lang_pred", "_p.score").drop("_p")


def run_document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled four fifths of the corpus."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))), "text", "lang")
    return identify(docs, "text", model, [F.col("doc_id"), held_out(F.col("doc_id")).alias("held_out")])
