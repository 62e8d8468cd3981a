"""Finds and removes passages of benchmark items in training texts.

The items' word windows, normalised, form a hash set that is sent to every
executor. One pass over the texts looks up the 64-bit hashes of each text's own
windows, of every width that an item has; a hit is confirmed by comparing the words
themselves. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpwatch.llm.staging import staged

WINDOW_WORDS = 10
BROADCAST_WINDOWS = 2_000_000  # about 300 MB; a larger set is joined by a shuffle instead
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD_WITH_TAIL = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def words(text: str | Column) -> Column:
    """Runs of digits, letters a to z and non-ASCII characters, A to Z in lower case; none for null."""
    column = F.col(text) if isinstance(text, str) else text
    split = F.split(F.translate(F.coalesce(column, F.lit("")), UPPER, LOWER), BETWEEN_WORDS)
    return F.array_remove(split, "")


def word_count(text: str) -> Column:
    """Number of ``words``, without making them lower case."""
    return F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), BETWEEN_WORDS), ""))


def _windows(tokens: str, width: int) -> Column:
    """(at, gram) for each run of ``width`` words, ``at`` counted from 1."""
    starts = F.sequence(F.lit(1), F.size(tokens) - (width - 1))
    grams = F.transform(starts, lambda i: F.struct(i.alias("at"), F.concat_ws(" ", F.slice(tokens, i, width)).alias("gram")))
    return F.when(F.size(tokens) >= width, grams).otherwise(F.array().cast("array<struct<at:int,gram:string>>"))


def item_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """(gram, width, items): every window of the items and the items it occurs in.

    An item of fewer than ``window`` words is one window; one without words has none.
    """
    tokens = benchmark.select(F.col(item).cast("string").alias("item"), words(text).alias("tokens")).where(F.size("tokens") > 0)
    long = tokens.where(F.size("tokens") >= window).select("item", F.explode(_windows("tokens", window)).alias("w"))
    short = tokens.where(F.size("tokens") < window).select("item", F.size("tokens").alias("width"), F.concat_ws(" ", "tokens").alias("gram"))
    every = long.select("item", F.lit(window).alias("width"), F.col("w.gram").alias("gram")).unionByName(short)
    return every.groupBy("gram", "width").agg(F.collect_set("item").alias("items"))


def _text_windows(texts: DataFrame, widths: list[int]) -> DataFrame:
    """``texts`` with one row for each run of words (at, width) of one of the widths."""
    places = F.when(F.size("tokens") > 0, F.sequence(F.lit(1), F.size("tokens")))
    placed = texts.select("*", F.explode_outer(places).alias("at"))  # outer: no filter that splits the text once more
    sized = placed.select("*", F.explode(F.array(*map(F.lit, widths))).alias("width"))
    return sized.where(F.col("at") + F.col("width") - 1 <= F.size("tokens"))


def _covered(spans: Column) -> Column:
    """Number of word positions that the spans (at, width) cover together."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def extend(seen: Column, span: Column) -> Column:
        end = F.greatest(seen["end"], span["at"] + span["width"])
        return F.struct(end.alias("end"), (seen["n"] + end - F.greatest(seen["end"], span["at"])).alias("n"))

    return F.aggregate(F.array_sort(spans), start, extend, lambda seen: seen["n"])


def hits(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """(key, n_hit, items, spans) for the texts that hold a window of an item.

    ``spans`` lists each hit's first word and width, ``n_hit`` counts the words
    inside any of them, ``items`` are the ids, as text and sorted, of the items hit.
    """
    known = staged(item_windows(benchmark, item, item_text, window), "item-windows")
    sizes = {r["width"]: r["n"] for r in known.groupBy("width").agg(F.count("*").alias("n")).collect()}
    found = _text_windows(docs.select(F.col(key).alias("key"), words(text).alias("tokens")), sorted(sizes) or [window])
    gram = F.concat_ws(" ", F.slice("tokens", F.col("at"), F.col("width")))
    if sum(sizes.values()) <= BROADCAST_WINDOWS:
        hashed = known.select(F.xxhash64(F.split("gram", " ")).alias("known_hash"), F.col("gram").alias("known_gram"), "items")
        found = found.withColumn("hash", F.xxhash64(F.slice("tokens", F.col("at"), F.col("width"))))
        same = gram.between(F.col("known_gram"), F.col("known_gram"))  # an equality would become part of the key, built for every window
        found = found.join(F.broadcast(hashed), (F.col("hash") == F.col("known_hash")) & same)
    else:  # the words of a window travel, not those of its whole text
        found = found.select("key", "at", "width", gram.alias("gram")).join(known.drop("width"), "gram")
    per_text = found.groupBy("key").agg(
        F.collect_list(F.struct("at", "width")).alias("spans"), F.collect_set("items").alias("item_sets")
    )
    items = F.array_sort(F.array_distinct(F.flatten("item_sets")))
    return per_text.select(F.col("key").alias(key), _covered(F.col("spans")).alias("n_hit"), items.alias("items"), "spans")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", spans_only: bool = False, **columns) -> DataFrame:
    """``docs`` without the texts that hold a benchmark passage, or with only the passages' words cut out.

    Rows with a null key are never matched and stay as they are.
    """
    found = hits(docs, benchmark, key, text, **columns).select(F.col(key).alias("hit"), "spans")
    if not spans_only:
        return docs.join(found, docs[key] == found["hit"], "left_anti")
    whole = docs.select(F.struct(*docs.columns).alias("doc"))  # apart from the columns used here
    content = F.col("doc")[text]
    pieces = F.regexp_extract_all(content, F.lit(WORD_WITH_TAIL), F.lit(0))
    outside = lambda i: ~F.exists("spans", lambda s: (i + 1 >= s["at"]) & (i + 1 < s["at"] + s["width"]))
    head = F.regexp_extract(content, "^" + BETWEEN_WORDS, 0)
    cut = F.concat(head, F.array_join(F.filter(pieces, lambda piece, i: outside(i)), ""))
    left = F.when(F.col("spans").isNotNull(), cut).otherwise(content).alias(text)
    joined = whole.join(found, F.col("doc")[key] == F.col("hit"), "left")
    return joined.select(*[left if c == text else F.col("doc")[c].alias(c) for c in docs.columns])
