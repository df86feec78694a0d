"""Benchmark decontamination by winnowing.

A benchmark item is a set of windows of ``window`` consecutive words. Documents and items
are fingerprinted alike: hash every k-word run, and in every window keep the smallest hash of
the runs that lie in it. Equal windows keep equal hashes, so a document that contains a
window of an item shares a fingerprint with it, whatever surrounds the window. Only
documents that share one are read again, and only around the shared runs are their windows
compared with the items' word for word.

Everything is built-in column functions and joins. The planner sees the size of the stored
fingerprints: a small benchmark is broadcast, a large one shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.expressions import let
from dosewise.session import new_work_dir, stage

# Words are runs of digits, lower-case letters and non-ASCII characters, after A-Z became a-z.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RUN_WORDS = 4  # words of a hashed run; two steps of doubling make one


def words_of(text: Column) -> Column:
    """The words of a text; null has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def _doubled(step: int, combine):
    """x to the array of combine(x[i], x[i + step]), for every i that has both."""
    return lambda x: F.transform(F.slice(x, 1, F.greatest(F.size(x) - step, F.lit(0))), lambda v, i: combine(v, F.get(x, i + step)))


def run_hashes(words: Column) -> Column:
    """The hash of every 4-word run."""
    return let(let(F.transform(words, lambda w: F.xxhash64(w)), _doubled(1, F.xxhash64)), _doubled(2, F.xxhash64))


def fingerprints(words: Column, window: int) -> Column:
    """The distinct smallest hashes of each window's runs."""
    kept, width, runs = run_hashes(words), 1, window - RUN_WORDS + 1
    while width < runs:
        step = min(width, runs - width)
        kept = let(kept, _doubled(step, F.least))
        width += step
    return F.array_distinct(kept)


def _spans(words: str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.col(words), start + 1, length), " ")


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, window: int = 10, id_column: str = "doc_id",
                           text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """Per document row: doc_id, n_words, n_hit, n_items, items (sorted ids as strings).

    A word is hit if it lies in an occurrence of a window of an item; an item of fewer words is
    one window. Null and empty texts have no words and no hits, and an item without words or
    id matches nothing. Results depend on the text alone, so repeated rows, repeated ids and
    null ids are all annotated alike. Other columns are ignored.
    """
    if window < RUN_WORDS:
        raise ValueError(f"a window has {RUN_WORDS} words at least")
    spark = documents.sparkSession
    path = new_work_dir(spark, "decontamination")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    docs = documents.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.unhex(F.md5(text)).alias("key"))

    items = (benchmark.select(F.col(item_column).cast("string").alias("item"), words_of(F.col(text_column)).alias("words"))
             .where("item is not null and size(words) > 0"))
    length = F.least(F.size("words"), F.lit(window))
    starts = F.explode(F.sequence(F.lit(0), F.size("words") - length))
    windows = items.select("item", "words", length.alias("n"), starts.alias("i"))
    windows = stage(windows.select("item", "n", _spans("words", F.col("i"), F.col("n")).alias("span")).distinct(), f"{path}/windows")
    # Items shorter than a window can hide between two kept runs, so their own lengths are looked up too.
    short = sorted(r[0] for r in windows.where(F.col("n") < window).select("n").distinct().collect())

    prints = windows.where(F.col("n") == window).select(F.explode(fingerprints(F.split("span", " "), window)).alias("print"))
    prints = stage(prints.distinct(), f"{path}/fingerprints")
    described = docs.select("doc_id", "key", let(words_of(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), fingerprints(w, window).alias("kept"))).alias("t"))
    described = stage(described.select("doc_id", "key", "t.*"), f"{path}/described")
    shared = (described.select("key", F.explode("kept").alias("print")).join(prints, "print")
              .groupBy("key").agg(F.collect_set("print").alias("prints")))
    shared = stage(shared, f"{path}/shared")

    # Extend: every window around a shared run, in one document of each text.
    def around(words: Column) -> Column:
        shared_runs = let(run_hashes(words), lambda runs: F.filter(
            F.sequence(F.lit(0), F.size(runs) - 1), lambda i: F.array_contains("prints", F.get(runs, i))))
        starts = F.array_distinct(F.flatten(F.transform(shared_runs, lambda i: F.sequence(
            F.greatest(i - (window - RUN_WORDS), F.lit(0)), F.least(i, F.size(words) - window)))))
        return F.transform(starts, lambda i: F.struct(i.alias("i"), F.array_join(F.slice(words, i + 1, window), " ").alias("span")))

    found = docs.join(shared, "key").select("key", F.explode(let(words_of(F.col("text")), around)).alias("at"))
    found = found.select("key", F.lit(window).alias("n"), "at.*")
    if short:
        # The longest word of a short item tells which texts can hold it at all.
        word = F.array_sort(F.split("span", " "), lambda x, y: F.length(y) - F.length(x))[0].alias("word")
        rare = windows.where(F.col("n") < window).select(word).distinct()
        holders = docs.select("key", F.explode(F.array_distinct(words_of(F.col("text")))).alias("word")).join(rare, "word")
        spans_of = lambda words: F.flatten(F.array(*[F.transform(
            F.filter(F.sequence(F.lit(0), F.size(words)), lambda i: i + n <= F.size(words)),
            lambda i: F.struct(F.lit(n).alias("n"), i.alias("i"), F.array_join(F.slice(words, i + 1, n), " ").alias("span"))) for n in short]))
        brief = docs.join(holders.select("key").distinct(), "key").select("key", F.explode(let(words_of(F.col("text")), spans_of)).alias("at"))
        found = found.unionByName(brief.select("key", "at.*"))
    spans = windows.select("n", "span").distinct()
    matched = stage(found.join(spans, ["n", "span"]).distinct(), f"{path}/matched")

    # Words of overlapping windows count once: each window adds what lies beyond the furthest end so far.
    places = matched.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("i", "n"))).alias("at"))
    covered = F.aggregate("at", F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit")), lambda s, x: F.struct(
        F.greatest(s["end"], x["i"] + x["n"]).alias("end"),
        (s["hit"] + F.greatest(x["i"] + x["n"] - F.greatest(s["end"], x["i"]), F.lit(0))).alias("hit")), lambda s: s["hit"])
    named = (matched.select("key", "n", "span").distinct().join(windows, ["n", "span"])
             .groupBy("key").agg(F.array_sort(F.collect_set("item")).alias("items")))
    results = stage(places.select("key", covered.cast("long").alias("n_hit")).join(named, "key"), f"{path}/results")
    return described.select("doc_id", "key", "n_words").join(results, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``documents`` without those that contain a full window of a benchmark item, or that consist
    of benchmark passages by half or more. So a common word or phrase that is an item of its own
    takes no text with it that merely uses it. The text alone decides: ids may be missing or repeated."""
    key = F.unhex(F.md5(F.coalesce(F.col("text").cast("string"), F.lit(""))))
    length = F.when(F.size(words_of(F.col("text"))) < window, "short").otherwise("full")
    items = benchmark.where("item_id is not null").select(length.alias("item_id"), "text")
    found = contaminated_documents(documents.select(key.alias("key"), "text"), items, window, id_column="key")
    hit = found.where("array_contains(items, 'full') or (n_hit > 0 and 2 * n_hit >= n_words)").select(F.col("doc_id").alias("hit")).distinct()
    hit = stage(hit, f"{new_work_dir(documents.sparkSession, 'contaminated')}/texts")
    rows = documents.select(F.struct("*").alias("document"), key.alias("hit"))
    return rows.join(hit, "hit", "left_anti").select("document.*")
