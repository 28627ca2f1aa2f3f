"""Benchmark passages in documents: winnowed runs of words, joined and extended."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custometry.session import reliable_checkpoint

#: Fingerprints that go to every task at once; a larger benchmark takes several passes over the documents.
PRINTS_PER_PASS = 1_000_000
_SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def letter_words(text: Column) -> Column:
    """Words of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    plain = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase + _SEPARATORS,
                        ascii_lowercase + " " * len(_SEPARATORS))
    return F.array_remove(F.split(plain, " "), "")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _over_neighbours(values: Column, reach: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with the ``reach`` - 1 after it; too few follow the last ones."""
    have = 1
    while have < reach:
        step = min(have, reach - have)
        values = _with(values, lambda v, step=step: F.zip_with(v, F.slice(v, step + 1, F.size(v)), combine))
        have += step
    return values


def winnow(words: Column, window: int, run: int) -> Column:
    """For each ``window`` consecutive words the least hash among their runs of ``run`` words.

    Equal windows have equal fingerprints wherever they are, so texts that share
    ``window`` words in a row share a fingerprint.
    """
    run = min(run, window)
    runs = _over_neighbours(F.transform(words, lambda w: F.xxhash64(w)), run, lambda a, b: F.xxhash64(a, b))
    least = _over_neighbours(runs, window - run + 1, lambda a, b: F.least(a, b))
    return F.slice(least, 1, F.greatest(F.size(words) - (window - 1), F.lit(0)))


def _passages(items: DataFrame, window: int, run: int) -> DataFrame:
    """Each distinct passage of the benchmark: its length in words, fingerprint and items."""
    length = F.least(F.size("words"), F.lit(window))
    texts = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1),
                        lambda at: F.array_join(F.slice("words", at, length), " "))
    passages = (items.where(F.size("words") > 0).select("item", length.alias("length"), F.explode(texts).alias("passage"))
                .groupBy("length", "passage").agg(F.array_sort(F.collect_set("item")).alias("items")))
    fingerprint = reduce(lambda other, n: F.when(F.col("length") == n, winnow(F.split("passage", " "), n, run)[0]).otherwise(other),
                         range(1, window + 1), F.lit(None))
    return passages.withColumn("print", fingerprint)


def find_benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_id_col: str = "item_id", item_text_col: str = "text",
                            window: int = 10, run: int = 7) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item, or a whole item with
    fewer. Windows of documents and items meet by their fingerprints; where these
    agree the words themselves are compared, and passages that overlap or adjoin
    make up longer ones.

    Returns one row per document: id, n_words, n_hit (words inside passages), items
    (ids as strings in their order, each once). Null and empty texts have no words
    and no passages. Repeated rows get equal results, and so do documents without
    an id. Passages of an item without an id count in n_hit but name no item.
    """
    passages = reliable_checkpoint(_passages(
        items.select(F.col(item_id_col).cast("string").alias("item"), letter_words(F.col(item_text_col)).alias("words")),
        window, run))
    # Passages of the same items go by the name of one of them, so long lists of items stay in one place.
    groups = passages.groupBy("items").agg(F.min("passage").alias("group"))
    named = reliable_checkpoint(passages.join(groups, "items").select("length", "print", "passage", "group"))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("same"), letter_words(F.col(text_col)).alias("words"))

    found = []
    for length, count in sorted(named.groupBy("length").agg(F.count_distinct("print")).collect()):
        known = named.where(F.col("length") == length)
        windows = (texts.select("id", "same", "words", winnow(F.col("words"), length, run).alias("prints"))
                   .select("id", "same", "words", F.posexplode_outer("prints").alias("at", "print")))
        parts = -(-count // PRINTS_PER_PASS)
        for part in range(parts):
            prints = known.where(F.pmod("print", F.lit(parts)) == part).select("print").distinct()
            found.append(windows.join(F.broadcast(prints), "print").select(
                "id", "same", F.struct(F.col("at").alias("start"), (F.col("at") + length).alias("end")).alias("span"),
                F.array_join(F.slice("words", F.col("at") + 1, length), " ").alias("passage")))
    if not found:
        return docs.select(F.col(id_col), _count_words(F.col(text_col)).alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                           F.array().cast("array<string>").alias("items"))
    hits = reliable_checkpoint(
        reduce(DataFrame.unionAll, found).join(named.select("passage", "group"), "passage")
        .groupBy("id", "same").agg(F.collect_set("span").alias("spans"), F.array_sort(F.collect_set("group")).alias("groups")))
    # Many documents hold the same passages; their items are listed once.
    listed = (hits.select("groups").distinct().select("groups", F.explode("groups").alias("group")).join(groups, "group")
              .groupBy("groups").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    hits = hits.join(listed, "groups").select(F.col("id").alias("hit_id"), F.col("same").alias("hit_same"), "items",
                                              _covered(F.col("spans")).alias("n_hit"))
    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("same"), _count_words(F.col(text_col)).alias("n_words"))
            .join(hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("same") == F.col("hit_same")), "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def _count_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long")


def _covered(spans: Column) -> Column:
    """How many positions lie in at least one of the spans."""
    return F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda so_far, span: F.struct(
            (so_far.n + F.greatest(F.lit(0), span.end - F.greatest(span.start, so_far.end))).alias("n"),
            F.greatest(so_far.end, span.end).alias("end")),
        lambda so_far: so_far.n)
