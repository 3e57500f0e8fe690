"""Text quality by a sparse rule ensemble that runs as plain column expressions.

Small decision trees are grown on text statistics; every path from a root to a node is a rule, a conjunction
of thresholds.  A lasso logistic regression over the rules keeps the few that matter, and the score is
compiled into one Spark column, so scoring a corpus needs no Python and no model object.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import saved
from fleetlens.session import table_path

#: Most labelled rows, on average, that a model is fitted on.
SAMPLE_ROWS = 20_000
TREES, DEPTH, LASSO, SEED = 12, 4, 0.002, 7
#: Scores from here on count as good text.
THRESHOLD = 0.3

Condition = tuple[str, str, float]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; each is defined for empty texts and NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars = F.length(text)
    marks = F.regexp_replace(text, r"[\p{L}\p{N}\s]+", "")
    share = lambda part: part / F.greatest(chars, F.lit(1))
    spaces = chars - F.length(F.replace(text, F.lit(" ")))
    lines = F.split(text, "\n")
    return {
        "log_chars": F.log1p(chars.cast("double")),
        "mark_share": share(F.length(marks)),
        "rare_mark_share": share(F.length(F.regexp_replace(marks, r"[.,;:'\"()!?|-]+", ""))),
        "bar_share": share(F.length(marks) - F.length(F.replace(marks, F.lit("|")))),
        "shout_share": share(F.length(marks) - F.length(F.replace(marks, F.lit("!")))),
        "upper_share": share(F.length(F.regexp_replace(text, "[^A-Z]+", ""))),
        "digit_share": share(F.length(F.regexp_replace(text, "[^0-9]+", ""))),
        "word_chars": chars / (spaces + 1),
        "stuck_words": F.regexp_count(text, F.lit(r"(?<!\S)(\S++) \1(?!\S)")) / (spaces + 1),
        "line_chars": chars / F.size(lines),
        "repeated_lines": 1 - F.size(F.array_distinct(lines)) / F.size(lines),
    }


@dataclass(frozen=True)
class RuleModel:
    """Logistic score ``intercept + sum of the weights of the rules that hold``."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self, statistics: dict[str, Column]) -> Column:
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            total = total + F.when(holds(conditions, statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(conditions: tuple[Condition, ...], statistics: dict[str, Column]) -> Column:
    out = F.lit(True)
    for name, side, limit in conditions:
        out = out & (statistics[name] <= limit if side == "<=" else statistics[name] > limit)
    return out


def tree_rules(description: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """All paths of the trees that Spark's text form of a forest describes, the shortest form of each."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        indent = len(found[1])
        path = [p for p in path if p[0] < indent] + [(indent, (names[int(found[2])], found[3], float(found[4])))]
        tightest: dict[tuple[str, str], float] = {}
        for _, (name, side, limit) in path:
            pick = min if side == "<=" else max
            tightest[name, side] = pick(limit, tightest.get((name, side), limit))
        rules.add(tuple(sorted((name, side, limit) for (name, side), limit in tightest.items())))
    return rules


def fit_rules(labelled: DataFrame, text_col: str, label_col: str, sample_rows: int = SAMPLE_ROWS) -> RuleModel:
    """Fit the ensemble on about ``sample_rows`` rows of ``labelled``, drawn by a hash of the text.

    Labels are 0 or 1; rows with other or NULL labels are left out.  Without both labels the model is the
    constant share of label 1 (1 if there are no labels at all).
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label")
    )
    by_label = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(by_label) < 2:
        return RuleModel(10.0 if 0.0 not in by_label else -10.0, ())
    share = min(1.0, sample_rows / sum(by_label.values()))
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    statistics = text_statistics(F.col("text"))
    names = list(statistics)
    table = saved(drawn.select("label", *[c.cast("double").alias(n) for n, c in statistics.items()]))
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(table)
    forest = RandomForestClassifier(
        numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="0.5", minInstancesPerNode=5, seed=SEED
    ).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString, names))
    if not rules:
        return RuleModel(math.log(by_label[1.0] / by_label[0.0]), ())
    columns = {n: F.col(n) for n in names}
    flags = table.select("label", F.array(*[holds(r, columns).cast("double") for r in rules]).alias("flags"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60).fit(
        flags.select("label", array_to_vector("flags").alias("features"))
    )
    kept = [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w]
    return RuleModel(float(lasso.intercept), tuple(kept))


def score_texts(df: DataFrame, text_col: str, model: RuleModel, score: str = "score") -> DataFrame:
    """``df`` with a ``score`` between 0 and 1 for every row; NULL texts score as empty ones.

    Rows, repeats included, and columns are kept; an existing column named ``score`` is replaced.
    """
    packed = df.withColumn("_s", F.struct(*[c.alias(n) for n, c in text_statistics(F.col(text_col)).items()]))
    fields = {n: F.col(f"_s.{n}") for n in text_statistics(F.lit(""))}
    return packed.withColumn(score, model.score(fields)).drop("_s")


def held_out(id_col: Column) -> Column:
    """True for the fifth of ids whose labels no model learns from."""
    return F.crc32(id_col.cast("string").cast("binary")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> RuleModel:
    """Model of ``labels.quality`` over ``docs`` texts, without the held-out fifth."""
    known = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    return fit_rules(docs.select("doc_id", "text").join(known, "doc_id"), "text", "_quality")


def run_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled part of the corpus."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    model = fit_on_labels(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return score_texts(docs, "text", model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def keep_good_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose score is below the threshold; columns unchanged."""
    scored = score_texts(docs, "text", fit_on_labels(docs, labels), "_score")
    # a filter on the score itself would be merged into it and compute each statistic once per rule
    kept = scored.select(*docs.columns, F.explode_outer(F.array("_score")).alias("_kept")).where(F.col("_kept") >= THRESHOLD)
    return kept.select(*docs.columns)
