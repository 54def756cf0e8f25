"""Mixing the sources of a corpus to target weights, in whole copies of documents.

Every source gets a target number of words. Divided by the source's own words,
it says how many copies of each of its documents the mix should take, usually a
fraction. Pivotal dependent rounding turns the fractions into whole copies: of
two documents with a fraction left, words move at random from one to the other
until one of them is taken whole or not at all; the other goes on to meet the
next. The words of a source are thus kept exactly until its last document,
which takes the nearer side, and every document but that one is expected to be
taken as often as its source's fraction says.

The documents of a source meet in a tree: groups of about FAN_IN settle all but
one of their documents, and those that are left meet in groups again. No task
holds more than some groups, however large a source is. All draws are hashes of
the documents' own values, so a rerun gives the same mix.

A null text has no words; documents without words are taken zero words of. A
null source is a source of its own, after all others. Rows that are equal in
doc_id, source and size are interchangeable copies, and each gets its own row in
the result. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sampling import dense_index
from .groups import join_totals
from .storage import stored

FAN_IN = 64  # documents that meet in one group of the tree
UNIT = 1 << 20  # words are moved in this fraction of a word, so that sums stay exact


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    led = F.regexp_replace(F.coalesce(text, F.lit("")), r"^[\x20\x09-\x0D]++", "")
    return F.length(F.regexp_replace(led, r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "w")).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """totals (source, source_size, ...) with each source's target in words.

    Sources share `share` times all words by weight. A target stops at `most`
    times its source's words; what is over goes to the others by weight. Each
    step raises the words per weight to what the sources below their limit can
    share, until no further source reaches its limit."""
    placed = dense_index(totals, [F.asc_nulls_last("source")], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    weighed = stored(placed.select(*totals.columns, weight.alias("weight"), (F.col("source_size") * most).alias("limit")), "source-weights")
    wanted = (weighed.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, None
    while True:
        is_full = F.col("limit") <= F.col("weight") * level
        held, free, now = weighed.agg(F.sum(F.when(is_full, F.col("limit"))), F.sum(F.when(~is_full, F.col("weight"))), F.count_if(is_full)).first()
        if now == full or not free:
            break
        level, full = max(level, (wanted - (held or 0)) / free), now
    target = F.least(F.col("limit"), F.col("weight") * F.lit(level)) if free else F.col("limit")
    return weighed.select(*totals.columns, target.alias("target"))


def settle(items: Column, seed: int) -> Column:
    """Struct of `left`, the one item of a group that may still hold a part of its
    words, and `done`, all others. Items hold `held` of `size` units."""

    def meet(state: Column, item: Column) -> Column:
        a, b = state["left"], item
        a_size, b_size = a["words"] * UNIT, b["words"] * UNIT
        gain, loss = F.least(a_size - a["held"], b["held"]), F.least(a["held"], b_size - b["held"])
        draw = F.pmod(F.xxhash64(F.lit(seed), a["mark"], b["mark"]), F.lit(UNIT)) / UNIT
        moved = F.when(draw * (gain + loss) < loss, gain).otherwise(-loss)
        one, other = a.withField("held", a["held"] + moved), b.withField("held", b["held"] - moved)
        whole = (one["held"] == 0) | (one["held"] == a_size)
        return F.struct(F.when(whole, other).otherwise(one).alias("left"), F.concat(state["done"], F.array(F.when(whole, one).otherwise(other))).alias("done"))

    start = F.struct(items[0].alias("left"), F.slice(items, 1, 0).alias("done"))
    return F.aggregate(F.slice(items, 2, F.size(items)), start, meet)


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 13) -> DataFrame:
    """doc_id, source, size, source_size, target, copies and taken (words) of every
    document of docs (doc_id, source, text). Sources in ascending order of their
    names get the weights in turn."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    rows = stored(sized.groupBy("doc_id", "source", "words").agg(F.count("*").alias("rows")), "document-sizes")
    totals = rows.groupBy("source").agg(F.sum(F.col("words") * F.col("rows")).alias("source_size"), F.count("*").alias("documents"))
    targets = stored(source_targets(totals, weights, share, most), "source-targets")

    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Of equal rows, `full` take one copy more than the rest, and one may hold a fraction of a copy.
    more = F.col("rows") * (F.col("copies") - F.floor("copies"))
    mark = F.xxhash64(F.lit(seed), "doc_id", "source", "words")
    held = F.round(F.col("words") * UNIT * (more - F.floor(more))).cast("long")
    item = F.struct(mark.alias("mark"), held.alias("held"), "words", "doc_id", "rows", F.floor("copies").alias("copies"), F.floor(more).alias("full"), "source_size", "target")
    groups = F.ceil(F.col("documents") / FAN_IN)
    level = join_totals(rows, targets, "source", "documents").withColumn("copies", copies).select("source", F.pmod(mark, groups).alias("group"), item.alias("item"))
    most_groups, settled = targets.agg(F.max(groups)).first()[0] or 1, []
    while True:
        met = stored(level.groupBy("source", "group").agg(settle(F.sort_array(F.collect_list("item")), seed).alias("met")), "settled")
        settled.append(met.select("source", F.explode("met.done").alias("item")))
        level = met.select("source", F.floor(F.col("group") / FAN_IN).alias("group"), F.col("met.left").alias("item"))
        if most_groups <= 1:
            break
        most_groups = -(-most_groups // FAN_IN)
    every = reduce(DataFrame.union, settled, level.select("source", "item")).select("source", "item.*")
    nearer = (F.col("held") * 2 >= F.col("words") * UNIT) & (F.col("held") > 0)
    extra = F.when(F.col("row") <= F.col("full"), 1).when((F.col("row") == F.col("full") + 1) & nearer, 1).otherwise(0)
    one_each = every.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).withColumn("copies", F.col("copies") + extra)
    return one_each.select("doc_id", "source", F.col("words").alias("size"), "source_size", "target", "copies", (F.col("words") * F.col("copies")).alias("taken"))
