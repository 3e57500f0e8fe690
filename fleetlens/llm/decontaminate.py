"""Benchmark decontamination with templates: finds items even when their numbers, names or units changed.

Texts are canonicalised: numbers, capitalised names inside sentences and units after numbers become typed
placeholders.  Hashed windows of the resulting templates are joined, beside windows in which names stay as words in
lower case, since capitals get lost in copies.  A document that holds enough of an item's windows is aligned with
it; the values in the placeholders then have to correspond consistently, as they do in a question that was only
given other parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import saved
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.session import table_path

#: Words of a template window (fixed by how windows are hashed), and share of an item's words that a document must hold.
WINDOW_WORDS = 5
MIN_SHARE = 0.8
#: Words in a row that are enough of a longer item.
MIN_RUN = 20
#: Share of an item's words in common windows from which a document is aligned with it: an edit breaks up to five windows.
ALIGNED_SHARE = 0.4
#: Largest share of an item's placeholders that may break the correspondence of values.
MAX_BROKEN = 0.2

#: Units of measure and currency that count as a placeholder after a number.
UNITS = (
    "mm|cm|m|km|in|inch|inches|ft|feet|yd|yards|mi|mile|miles|meter|meters|metre|metres|mg|g|kg|gram|grams|lb|lbs|"
    "pound|pounds|oz|ounce|ounces|ml|l|liter|liters|litre|litres|gallon|gallons|s|sec|second|seconds|min|minute|"
    "minutes|h|hour|hours|day|days|week|weeks|month|months|year|years|dollar|dollars|cent|cents|euro|euros|usd|eur|"
    "percent|degrees|mph|kmh|hz|w|kw|v|a|j|n|pa|k|c|f"
)
NUMBER, NAME, UNIT = "‹number›", "‹name›", "‹unit›"


def words_of(text: Column) -> Column:
    """Words of ``text`` in lower case; anything but letters, digits and placeholders separates them."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}‹›]+"), "")


def value_words(text: Column) -> Column:
    """Words as they stand; a number such as ``3.5`` or ``1,000`` is one word."""
    return words_of(F.regexp_replace(text, r"[.,](?<=\d[.,])(?=\d)", ""))


def marked_words(text: Column) -> Column:
    """As many words, with placeholders for numbers and units, and with the mark ``‹`` before names.

    A capitalised word counts as a name unless it starts the text, a line or a sentence.
    """
    number = r"\d++(?:[.,]\d++)*+"
    measured = F.regexp_replace(text, rf"{number}[ -](?i:{UNITS})(?!\p{{L}})", f"{NUMBER} {UNIT}")
    numbered = F.regexp_replace(measured, number, NUMBER)
    return words_of(F.regexp_replace(numbered, r"\p{Lu}(?<=[^\s.!?:]\s\p{Lu})\p{Ll}++", "‹$0"))


def is_name(word: Column) -> Column:
    return word.startswith("‹") & ~word.endswith("›")


def template_word(word: Column) -> Column:
    return F.when(is_name(word), NAME).otherwise(word)


def folded_word(word: Column) -> Column:
    return F.when(is_name(word), F.substring(word, 2, 1 << 30)).otherwise(word)


def windows_of(words: DataFrame, length: int) -> DataFrame:
    """(``id``, ``at``, ``window``) for each window of ``length`` words (1 to 5) of ``id``, ``marked`` and ``plain``.

    A window with a name counts twice, as a template and with the name in lower case.  Shorter windows than
    ``WINDOW_WORDS`` keep their numbers too in the second form.  Hashes of 1, 2 and 4 words are each built from the
    shorter ones for the whole text at once.
    """
    both = lambda a, b: F.xxhash64(a, b)
    after = lambda name, n: F.slice(name, F.lit(n + 1), F.size(name))
    hashes = lambda name, form=lambda w: w: F.transform(name, lambda w: F.xxhash64(form(w)))
    named = words.withColumn("named", F.exists("marked", is_name))
    # without names both forms are the same, and the second one stays NULL
    second = hashes("plain") if length < WINDOW_WORDS else F.when(F.col("named"), hashes("marked", folded_word))
    first = F.when(F.col("named"), hashes("marked", template_word)).otherwise(hashes("marked"))
    hashed = named.select("id", first.alias("t1"), second.alias("f1"))
    built = {1: (), 2: ((2, 1, 1),), 3: ((2, 1, 1), (3, 2, 1)), 4: ((2, 1, 1), (4, 2, 2)), 5: ((2, 1, 1), (4, 2, 2), (5, 4, 1))}
    for n, head, tail in built[length]:
        hashed = hashed.select("*", *[F.zip_with(f"{k}{head}", after(f"{k}{tail}", head), both).alias(f"{k}{n}") for k in "tf"])
    whole = lambda k: F.slice(f"{k}{length}", F.lit(1), F.greatest(F.size(f"{k}1") - (length - 1), F.lit(0))).alias(k)
    zipped = hashed.select("id", whole("t"), whole("f")).select("id", F.arrays_zip("t", F.coalesce("f", "t").alias("f")).alias("windows"))
    # the outer form keeps the optimizer from computing all windows once more in a filter on their number
    each = zipped.select("id", F.posexplode_outer("windows").alias("at", "w"))
    forms = F.when(F.col("w.t") == F.col("w.f"), F.array("w.t")).otherwise(F.array("w.t", "w.f"))
    return each.select("id", "at", F.explode_outer(forms).alias("window"))


def contaminated(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text: str = "text", min_share: float = MIN_SHARE, min_run: int = MIN_RUN,
) -> DataFrame:
    """Pairs of documents and benchmark items they contain, possibly in part, edited or with other parameters.

    A document contains an item if it holds ``min_share`` of its words, or ``min_run`` of them in a row.  Items of
    five to nine words are not found with a changed word that leaves no five words in a row.

    Returns ``doc_id``, ``item_id``, ``share`` (of the item's words found), ``slots`` (its placeholders found) and
    ``changed`` (placeholders that hold another value in the document; 0 for a plain copy).
    Rows with a NULL id or a NULL or blank text take no part; a document id that repeats is judged by all its rows
    together, an item id by each of its texts, and pairs are reported once; items with equal texts are all
    reported.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    items = items.select(F.col(item_col).alias("item_id"), F.col(item_text).alias("text")).where("item_id is not null")
    items = items.select("item_id", F.xxhash64("item_id", "text").alias("id"), "text", value_words(F.col("text")).alias("plain"))
    items = saved(items.withColumn("marked", marked_words(F.col("text"))).where(F.size("marked") > 0).distinct())
    # inside a sentence the item's first word looks like a name
    inside = F.slice(marked_words(F.concat(F.lit("x "), "text")), 2, 1 << 30)
    forms = items.select("id", "plain", F.explode(F.array("marked", inside)).alias("marked"))
    # a few placeholders alone would match anywhere
    bare = (F.size("marked") < WINDOW_WORDS) & F.forall("marked", lambda w: w.startswith("‹"))
    forms = forms.withColumn("marked", F.when(bare, F.col("plain")).otherwise(F.col("marked")))
    length = F.least(F.size("marked"), F.lit(WINDOW_WORDS))
    lengths = sorted(r[0] for r in items.select(length).distinct().collect()) or [WINDOW_WORDS]
    texts = docs.select(F.col("doc_id").alias("id"), marked_words(F.col("text")).alias("marked"), value_words(F.col("text")).alias("plain"))
    hits = None
    for n in lengths:
        wanted = windows_of(forms.where(length == n), n).distinct()
        wanted = wanted.select(F.col("id").alias("item"), F.col("at").alias("item_at"), "window")
        found = windows_of(texts, n).join(broadcast_if_small(wanted), "window").withColumn("length", F.lit(n))
        hits = found if hits is None else hits.unionByName(found)
    counted = hits.groupBy(F.col("id").alias("doc_id"), "item", "length").agg(
        F.collect_set("item_at").alias("found"), F.mode(F.col("at") - F.col("item_at"), True).alias("shift")
    )
    held = F.size(F.array_distinct(F.flatten(F.transform("found", lambda a: F.sequence(a, a + F.col("length") - 1)))))
    sizes = items.select(F.col("id").alias("item"), F.size("marked").alias("words"))
    close = saved(
        counted.join(broadcast_if_small(sizes), "item").withColumn("held", held)
        .where((F.col("held") >= min(ALIGNED_SHARE, min_share) * F.col("words")) | (F.col("held") >= min_run))
        .select("doc_id", "item", "shift", "held", "words")
    )

    # words are taken after the join, so only from documents that may hold an item
    item_words = items.select(F.col("id").alias("item"), "item_id", F.col("plain").alias("item_words"), "marked")
    aligned = close.join(item_words, "item").join(docs, "doc_id")
    # the document's words from the item's first word on; NULLs stand for words before the document
    ahead = F.array_repeat(F.lit(None).cast("string"), F.greatest(-F.col("shift"), F.lit(0)).cast("int"))
    first = F.greatest(F.col("shift"), F.lit(0)).cast("int") + 1
    beside = lambda words: F.slice(F.concat(ahead, words), first, F.col("words"))
    aligned = aligned.withColumn("now", beside(value_words(F.col("text")))).withColumn("there", beside(marked_words(F.col("text"))))
    aligned = aligned.withColumn("all", F.arrays_zip("marked", "item_words", "now", "there"))
    alike = lambda s: F.coalesce(
        (template_word(s["marked"]) == template_word(s["there"])) | (folded_word(s["marked"]) == folded_word(s["there"])), F.lit(False)
    )
    run = F.aggregate(
        "all", F.struct(F.lit(0).alias("now"), F.lit(0).alias("best")),
        lambda r, s: F.when(alike(s), F.struct((r["now"] + 1).alias("now"), F.greatest(r["best"], r["now"] + 1).alias("best")))
        .otherwise(F.struct(F.lit(0).alias("now"), r["best"].alias("best"))),
        lambda r: r["best"],
    )
    aligned = aligned.withColumn("run", run).withColumn("same", F.filter("all", alike))
    slots = F.transform(
        F.filter("same", lambda s: s["marked"].startswith("‹")),
        lambda s: F.struct(s["item_words"].alias("was"), s["now"].alias("now")),
    )
    share = F.greatest("held", F.size("same")) / F.col("words")
    checked = aligned.withColumn("share", share).where(
        ((F.col("share") >= min_share) | (F.col("run") >= min_run)) & F.exists("same", lambda s: s["item_words"] == s["now"])
    ).select("doc_id", "item_id", "share", slots.alias("filled"))
    pairs, before = F.size(F.array_distinct("filled")), F.size(F.array_distinct("filled.was"))
    return (
        checked.where(pairs - before <= MAX_BROKEN * F.size("filled"))
        .select(
            "doc_id", "item_id", "share", F.size("filled").alias("slots"),
            F.size(F.filter("filled", lambda s: s["was"] != s["now"])).alias("changed"),
        )
        .groupBy("doc_id", "item_id")
        .agg(F.max("share").alias("share"), F.max("slots").alias("slots"), F.min("changed").alias("changed"))
    )


def run_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that leaked into documents, re-parameterised ones included."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    return contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; columns unchanged."""
    leaks = contaminated(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
