"""Finding and removing passages of evaluation benchmarks in training documents.

All work is done by Spark SQL functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import store
from .texts import unused

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD, GAP = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
# Benchmark windows that are broadcast, at about 100 bytes each; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000


def words_of(text: str) -> Column:
    """The words of a text column with A-Z in lower case; NULL has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), GAP), "")


def all_windows(texts: DataFrame, keys: list[str], lengths: list[int]) -> DataFrame:
    """A row for each window of the given lengths in ``words``: (position, length, key), beside all the words."""
    last = F.greatest(F.size("words") - min(lengths), F.lit(0))
    length = F.explode(F.array(*map(F.lit, lengths))) if len(lengths) > 1 else F.lit(lengths[0])
    return (texts.select(*keys, "words", F.explode(F.sequence(F.lit(0), last)).alias("position"))
            .select("*", length.alias("length")).where(F.col("position") + F.col("length") <= F.size("words"))
            .withColumn("key", F.xxhash64(F.slice("words", F.col("position") + 1, F.col("length")))))


def window_text() -> Column:
    """The words of a window, joined by a space."""
    return F.array_join(F.slice("words", F.col("position") + 1, F.col("length")), " ")


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """(key, length, window, item_id) of the windows in each benchmark item.

    An item with fewer words than a window is one window; an item without words
    has none.
    """
    items = benchmark.select("item_id", words_of("text").alias("words"))
    whole = items.where(F.size("words").between(1, size - 1)).withColumn("window", F.array_join("words", " ")).select(
        F.xxhash64("words").alias("key"), F.size("words").alias("length"), "window", "item_id")
    return all_windows(items, ["item_id"], [size]).select("key", "length", window_text().alias("window"), "item_id").union(whole).distinct()


def identity() -> Column:
    """What tells documents apart: the doc_id and a hash of the text.  Within a struct, NULL equals NULL."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_key"))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                   broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """The documents that hold a passage of a benchmark item: (document, n_hit, spans, item_ids).

    A passage is any ``size`` consecutive words of an item, or all words of a
    shorter one; case and punctuation don't matter.  ``document`` is the row's
    ``identity``, ``n_hit`` counts the words inside any occurrence of a passage,
    ``spans`` has them as [start, end) pairs that don't touch, and ``item_ids`` says,
    sorted as text, whose passages occur.

    The distinct windows of the benchmark are a hash table of 64-bit keys that every
    worker holds, if there are at most ``broadcast_windows``; a larger table is
    joined by a shuffle.  The few keys that match are verified word by word.

    NULL and empty texts have no words.  Repeated rows are judged as one, and rows
    with the same doc_id each by its own text.  An item with a NULL item_id hits
    words but is not listed.
    """
    members = store(benchmark_windows(benchmark, size), "benchmark-windows")
    windows = members.select("key", "length", F.col("window").alias("passage")).distinct()
    lengths = [row["length"] for row in windows.select("length").distinct().collect()]  # at most ``size`` of them
    if windows.count() <= broadcast_windows:
        windows = F.broadcast(windows)

    texts = documents.select(identity().alias("document"), words_of("text").alias("words"))
    # The windows' words are only joined to texts for those whose key is found.
    found = store(all_windows(texts, ["document"], lengths or [size]).join(windows, ["key", "length"]).select(
        "document", F.col("position").alias("start"), (F.col("position") + F.col("length")).alias("end"),
        window_text().alias("window"), "passage"), "benchmark-hits")
    hits = found.where("window = passage").drop("window")
    in_order = Window.partitionBy("document").orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = (hits.groupBy("document", "start").agg(F.max("end").alias("end"))
             .withColumn("opens", F.col("start") > F.coalesce(reached, F.lit(-1)))
             .withColumn("span", F.count_if("opens").over(in_order))
             .groupBy("document", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .groupBy("document").agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"),
                                      F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))
    items = (hits.select("document", "passage").distinct()
             .join(members.select(F.col("window").alias("passage"), "item_id"), "passage")
             .groupBy("document").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    return spans.join(items, "document")


def mark_benchmark_words(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Append ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` (see ``benchmark_hits``) to all documents.

    They take the place of columns of these names; the others stay.  Documents
    without hits have 0 and empty lists.
    """
    columns = [name for name in documents.columns if name not in ("n_words", "n_hit", "item_ids", "spans")]
    key = unused("document", columns)
    found = benchmark_hits(documents, benchmark, size).withColumnRenamed("document", key)
    n_words = F.size(words_of("text")).cast("long")
    return (documents.select(*(f"`{name}`" for name in columns), identity().alias(key), n_words.alias("n_words"))
            .join(found, key, "left")
            .select(*(f"`{name}`" for name in columns), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    F.coalesce("spans", F.array().cast("array<struct<start: int, end: int>>")).alias("spans")))


def without_spans(text: str, spans: str) -> Column:
    """A text without the words in the spans; what stands between other words stays, save one space after each cut."""
    gaps = F.split(text, WORD)  # before, between and after the words
    parts = F.flatten(F.zip_with(gaps, F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda gap, word: F.array(gap, word)))
    begins = F.concat(F.array(F.lit(0)), F.transform(spans, lambda span: span["end"]))
    ends = F.concat(F.transform(spans, lambda span: span["start"]), F.array(F.size(gaps) - 1))
    pieces = F.zip_with(begins, ends, lambda begin, end: F.array_join(F.slice(parts, 2 * begin + 1, 2 * (end - begin) + 1), ""))
    return F.array_join(F.transform(pieces, lambda piece, i: F.when(i > 0, F.regexp_replace(piece, "^ ", "")).otherwise(piece)), "")


def remove_benchmarks(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, whole: bool = False) -> DataFrame:
    """Cut the passages of a benchmark out of ``text``, or drop all documents that hold any (``whole``).

    See ``benchmark_hits`` for what counts as a passage.  All columns stay.
    """
    key, spans = unused("document", documents.columns), unused("spans", documents.columns)
    found = benchmark_hits(documents, benchmark, size).select(F.col("document").alias(key), F.col("spans").alias(spans))
    keyed = documents.withColumn(key, identity())
    if whole:
        return keyed.join(found, key, "left_anti").select(documents.columns)
    return (keyed.join(found, key, "left")
            .withColumn("text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(without_spans("text", spans)))
            .select(documents.columns))
