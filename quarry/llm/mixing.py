"""Mixes sources to target shares by taking documents zero, one or more times.

Every document of a source should be taken the same fractional number of times.
Pivotal rounding turns these into whole numbers and keeps each source's total:
two documents pass words between each other, in a random direction, until one of
them is at a whole number; the other goes on to the next. Documents of about the
same size meet in small groups, each group passes on the one that is left, and
these meet again, as in a reduction tree, until one for each source and size is
left. Those few are rounded from the largest down, each to what brings the
source nearest to its target.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import WORD, row_key, table, text_of
from quarry.session import checkpointed

#: Documents that meet in one group of the reduction tree, on average.
GROUP = 64


def source_targets(sizes: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (3, 1, 2), most: float = 2.0) -> DataFrame:
    """Words to take from each source: source, source_size, target.

    ``sizes`` has columns source and size. All targets add up to ``share`` times
    all words. Sources in code point order, null last, weigh ``weights``,
    repeating. No source gives over ``most`` times its words; what that leaves
    over is shared among the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place - 1) % len(weights) + 1)
    weighed = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # From the source that fills first: the level at which it and all later ones would take the rest.
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    full = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / open_weight
    levels = weighed.withColumn("level", level)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return levels.withColumn("reached", reached).select(
        "source", "source_size", F.coalesce(F.least("cap", F.col("reached") * F.col("weight")), "cap").alias("target")
    )


def _chance(*of: Column) -> Column:
    """A number in [0, 1) that depends on the columns alone, so that reruns agree."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _let(value: Column, then) -> Column:
    """``then(value)``, with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), then), 0)


def _pass_words(seed: int, a: Column, b: Column) -> Column:
    """Moves words between two documents until one is whole: struct(settled, open)."""
    give_a = F.least(a.size * (1 - a.part), b.size * b.part)
    give_b = F.least(a.size * a.part, b.size * (1 - b.part))
    to_a = (give_a + give_b <= 0) | (_chance(F.lit(seed), a.key_id, a.key_text, b.key_id, b.key_text) * (give_a + give_b) < give_b)

    def moved(way: Column) -> Column:
        part_a = F.when(way.to_a, a.part + way.a / a.size).otherwise(a.part - way.b / a.size)
        part_b = F.when(way.to_a, b.part - way.a / b.size).otherwise(b.part + way.b / b.size)
        a_settles = F.when(way.to_a, a.size * (1 - a.part) <= b.size * b.part).otherwise(a.size * a.part <= b.size * (1 - b.part))
        whole_a = a.withField("part", F.when(way.to_a, 1.0).otherwise(0.0))
        whole_b = b.withField("part", F.when(way.to_a, 0.0).otherwise(1.0))
        bounded = lambda part: F.greatest(F.lit(0.0), F.least(F.lit(1.0), part))
        return F.when(a_settles, F.struct(whole_a.alias("settled"), b.withField("part", bounded(part_b)).alias("open"))).otherwise(
            F.struct(whole_b.alias("settled"), a.withField("part", bounded(part_a)).alias("open"))
        )

    return _let(F.struct(give_a.alias("a"), give_b.alias("b"), to_a.alias("to_a")), moved)


def _settle(group: Column, seed: int) -> Column:
    """Passes words along a group; all but the last document of the result are whole."""
    first = F.struct(F.get(group, 0).alias("open"), F.filter(group, lambda _: F.lit(False)).alias("settled"))
    step = lambda state, nxt: _let(
        _pass_words(seed, state.open, nxt),
        lambda pair: F.struct(pair.open.alias("open"), F.concat(state.settled, F.array(pair.settled)).alias("settled")),
    )
    return F.aggregate(F.slice(group, 2, F.greatest(F.size(group) - 1, F.lit(0))), first, step, lambda state: F.concat(state.settled, F.array(state.open)))


def _round_rest(group: Column) -> Column:
    """Rounds the last documents of a source, largest first, nearest to the words still due."""
    due = F.aggregate(group, F.lit(0.0), lambda total, x: total + x.size * x.part)
    rest = F.aggregate(group, F.lit(0.0), lambda total, x: total + x.size)
    start = F.struct(due.alias("due"), rest.alias("rest"), F.filter(group, lambda _: F.lit(False)).alias("settled"))

    def step(state: Column, nxt: Column) -> Column:
        rest = state.rest - nxt.size
        short = F.greatest(F.lit(0.0), state.due - rest)  # still due if this one stays out and all smaller ones go in
        take = F.when((nxt.size <= state.due) | (nxt.size - state.due < short), 1.0).otherwise(0.0)
        settled = F.concat(state.settled, F.array(nxt.withField("part", take)))
        return F.struct((state.due - take * nxt.size).alias("due"), rest.alias("rest"), settled.alias("settled"))

    return F.aggregate(group, start, step, lambda state: state.settled)


def copies_to_take(documents: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (3, 1, 2), most: float = 2.0, seed: int = 17) -> DataFrame:
    """How many times the mix takes each document, so that sources meet ``source_targets``.

    Size is the number of words. Returns key_id, key_text, source, size,
    source_size, target, rows (how many input rows repeat this one in full) and
    copies. Documents without words are never taken. Rows equal in id, text and
    source are taken equally often. Depends on the data and ``seed`` alone.
    """
    sizes = checkpointed(
        documents.select(*row_key(), "source", F.regexp_count(text_of(), F.lit(WORD)).cast("long").alias("size"))
        .groupBy("key_id", "key_text", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
    )
    targets = source_targets(sizes.select("source", (F.col("size") * F.col("rows")).alias("size")), share, weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = sizes.alias("d").join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("rate", rate)
    # A document stands for all its repeated rows: its words count once for each.
    document = F.struct("key_id", "key_text", F.col("size").alias("words"), "rows", "source_size", "target", F.floor("rate").alias("whole"),
                        (F.col("size") * F.col("rows")).cast("double").alias("size"), (F.col("rate") - F.floor("rate")).alias("part"))
    state = checkpointed(rated.select("source", F.log2(F.greatest("size", F.lit(1))).cast("int").alias("class"), document.alias("x")))
    largest = state.groupBy("source", "class").count().agg(F.max("count")).first()[0] or 0

    settled, left, level = [state.where("x.size = 0")], state.where("x.size > 0"), 0
    while largest > 1:
        groups = -(-largest // GROUP)
        group = F.pmod(F.xxhash64(F.lit(seed + level), "x.key_id", "x.key_text"), F.lit(groups))
        passed = checkpointed(
            left.groupBy("source", "class", group.alias("group")).agg(F.sort_array(F.collect_list("x")).alias("xs"))
            .select("source", "class", F.posexplode(F.reverse(_settle(F.col("xs"), seed + level))).alias("n", "x"))
        )
        settled.append(passed.where("n > 0").drop("n"))
        left, largest, level = passed.where("n = 0").drop("n"), groups if groups < largest else 1, level + 1
    last = left.groupBy("source").agg(F.sort_array(F.collect_list(F.struct(F.col("x.size").alias("by"), "x")), asc=False).alias("xs"))
    settled.append(last.select("source", F.lit(0).alias("class"), F.explode(_round_rest(F.transform("xs", lambda e: e.x))).alias("x")))
    every = reduce(DataFrame.unionByName, settled)
    return every.select(
        "x.key_id", "x.key_text", "source", F.col("x.words").alias("size"), "x.source_size", "x.target", "x.rows",
        F.when(F.col("x.size") > 0, F.col("x.whole") + F.col("x.part").cast("long")).otherwise(0).cast("long").alias("copies"),
    )


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """``documents`` in its own columns, each row as often as the mix takes it."""
    taken = copies_to_take(documents, **options).where("copies > 0").select(
        F.col("key_id").alias("id"), F.col("key_text").alias("sum"), F.col("source").alias("of"), "copies")
    rows = documents.select(F.struct("*").alias("row"), *row_key())
    match = F.col("key_id").eqNullSafe(F.col("id")) & (F.col("key_text") == F.col("sum")) & F.col("row.source").eqNullSafe(F.col("of"))
    return rows.join(taken, match).select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mixing_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    taken = copies_to_take(table(spark, base, "documents"))
    return taken.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).select(
        F.col("key_id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
