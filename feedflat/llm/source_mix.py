"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words. A document is taken as many whole times
as its source's target holds the source, which is certain, and once more if it
is drawn. The draw is Pareto order sampling: documents are ranked by their
random odds divided by the odds of inclusion, and the first ones fill what is
left of the target. The odds of inclusion grow with the root of a document's
length, so that a mix has more whole long texts than an even draw would give;
their level is set so that the words expected are those left to take. A document that no longer fits is skipped, and the draw goes
on down the ranks with those that do. One more document, the one that fits best,
closes the last gap, so that each source comes near its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflat.llm.tables import WORD, read_table, stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Ranks are summed in this many slices first, so that only one slice of a
#: source is ever sorted.
SLICES = 4096
#: A source is drawn from until this share of its target is left, or nothing fits.
CLOSE = 0.001
_ROUNDS = "array<struct<fits:double,cut:long,last_rank:double>>"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Targets for rows of (``source``, ``source_size``), one for each source.

    Sources in code point order, null last, take the weights in turn and share
    all words by them. No target exceeds ``most_copies`` times its source;
    what a source can't take is shared among the others by weight, until no
    target is too high.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    # Sources reach their limit in this order as the level rises.
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    most = F.col("source_size") * F.lit(float(most_copies))
    before = F.coalesce(F.sum(most).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(every) - before) / F.sum("weight").over(
        fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # The level rises with each source that reaches its limit, and would fall if one were held at it too early.
    levels = weighed.withColumn("level", level)
    return (levels.withColumn("level", F.max("level").over(every))
            .withColumn("target", F.least(most, F.col("level") * F.col("weight")))
            .drop("level", "weight"))


def _drawable(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """The documents, each as a ``row``, with their size in words and a random number in (0, 1)."""
    bits = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).bitwiseAND(F.lit((1 << 52) - 1))
    return docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("_id"), F.col(source_col).alias("_source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("_size"),
        ((bits + F.lit(0.5)) / F.lit(float(1 << 52))).alias("_draw"))


def _slice(rank: Column) -> Column:
    return F.least(F.floor(rank / (1 + rank) * SLICES), F.lit(SLICES - 1))


def _length_class(size: Column) -> Column:
    """Binary digits of a size; documents of one class have the same odds."""
    return F.length(F.bin(size))


def _class_odds(length_class: Column) -> Column:
    return F.pow(F.lit(2.0), length_class / 2)


def _odds_level(left: Column, classes: Column) -> Column:
    """What to multiply the odds of all classes by, so that ``left`` words are expected; found by halving steps."""
    def expected(level: Column) -> Column:
        return F.aggregate(classes, F.lit(0.0), lambda words, c: words + c["words"] / (1 + F.exp(-level) / _class_odds(c["class"])))

    steps = F.array(*[F.lit(64.0 / 2 ** n) for n in range(1, 50)])
    return F.exp(F.aggregate(steps, F.lit(0.0), lambda level, step: level + F.when(expected(level) < left, step).otherwise(-step)))


def _plan(facts: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """A row for each source: target, certain copies, the rounds of the draw and the closing document."""
    classes = facts.groupBy(F.col("_source").alias("source"), _length_class(F.col("_size")).alias("class")).agg(F.sum("_size").alias("words"))
    sizes = classes.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.array_sort(F.collect_list(F.struct("class", "words"))).alias("classes"))
    share = F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))
    targets = stored(source_targets(sizes, weights, most_copies)
                     .withColumn("whole", F.coalesce(F.floor(share), F.lit(0)))
                     .withColumn("chance", F.coalesce(share - F.col("whole"), F.lit(0.0)))
                     .withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
                     .withColumn("level", _odds_level(F.col("left"), F.col("classes"))).drop("classes"), "mix-targets")
    plan = targets.withColumns({"gap": F.col("left"), "open": F.col("chance") > 0, "rounds": F.expr(f"cast(array() as {_ROUNDS})")})
    while not plan.where("open").isEmpty():
        plan = stored(_next_round(facts, plan), "mix-round")
    misses = F.abs(F.col("_size") - F.col("gap"))
    closing = (_not_drawn(facts, plan.where("chance > 0")).where(misses < F.col("gap")).groupBy(F.col("source").alias("closing_source"))
               .agg(F.min(F.struct(misses.alias("misses"), F.col("rank"))).getField("rank").alias("closing_rank")))
    return stored(plan.join(closing, F.col("source").eqNullSafe(F.col("closing_source")), "left")
                  .select("source", "source_size", "target", "whole", "chance", "level", "rounds", "closing_rank"), "mix-plan")


def _not_drawn(facts: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents that no round has drawn yet, with their ranks and their source's plan."""
    ranked = facts.where("_size > 0").join(plan, F.col("_source").eqNullSafe(F.col("source"))).withColumn(
        "rank", _pareto_rank())
    return ranked.where(~_drawn(F.col("rank")))


def _next_round(facts: DataFrame, plan: DataFrame) -> DataFrame:
    """The plan after one more pass down the ranks, over those documents that fit into the gap.

    A pass ends at the first document that no longer fits; the next one leaves it out.
    """
    fitting = _not_drawn(facts, plan.where("open")).where(F.col("_size") <= F.col("gap"))
    slices = (fitting.groupBy("source", "gap", _slice(F.col("rank")).alias("slice")).agg(F.sum("_size").alias("words"))
              .withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("slice"))))
    within = F.col("upto") <= F.col("gap")
    cuts = stored(slices.groupBy(F.col("source").alias("cut_source")).agg(
        F.coalesce(F.min(F.when(~within, F.col("slice"))), F.lit(SLICES)).cast("long").alias("cut"),
        F.coalesce(F.sum(F.when(within, F.col("words"))), F.lit(0)).alias("before")), "mix-cuts")
    last = (fitting.join(cuts, F.col("source").eqNullSafe(F.col("cut_source"))).where(_slice(F.col("rank")) == F.col("cut"))
            .withColumn("upto", F.col("before") + F.sum("_size").over(Window.partitionBy("source").orderBy("rank")))
            .where(within).groupBy(F.col("source").alias("last_source")).agg(F.max("rank").alias("last_rank"), F.max("upto").alias("upto")))
    words = F.coalesce("upto", "before", F.lit(0))
    after = F.col("gap") - words
    drawn = F.struct(F.col("gap").alias("fits"), F.col("cut"), F.col("last_rank"))
    return (plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
            .join(last, F.col("source").eqNullSafe(F.col("last_source")), "left")
            .select(*[c for c in plan.columns if c not in ("gap", "open", "rounds")], after.alias("gap"),
                    (F.col("open") & (words > 0) & (after > CLOSE * F.col("target"))).alias("open"),
                    F.when(words > 0, F.concat("rounds", F.array(drawn))).otherwise(F.col("rounds")).alias("rounds")))


def _pareto_rank() -> Column:
    """Random odds over the document's odds of inclusion; null where nothing is drawn."""
    draw = F.col("_draw")
    return F.when(F.col("chance") > 0, draw / (1 - draw) / (F.col("level") * _class_odds(_length_class(F.col("_size")))))


def _drawn(rank: Column) -> Column:
    """Whether a round has drawn the document: it fitted, and its rank is within that round's sample."""
    return F.exists("rounds", lambda r: (F.col("_size") <= r["fits"]) & (
        (_slice(rank) < r["cut"]) | F.coalesce(rank <= r["last_rank"], F.lit(False))))


def _copies(frame: DataFrame, plan: DataFrame) -> DataFrame:
    rank = _pareto_rank()
    once_more = (F.col("chance") > 0) & (F.col("_size") > 0) & (
        _drawn(rank) | F.coalesce(rank == F.col("closing_rank"), F.lit(False)))
    plan = plan.select(*[F.col(c).alias(c if c in ("chance", "level", "rounds", "closing_rank") else f"_plan_{c}")
                         for c in plan.columns])
    return frame.join(plan, F.col("_source").eqNullSafe(F.col("_plan_source"))).withColumn(
        "_copies", F.when(F.col("_size") > 0, F.col("_plan_whole") + once_more.cast("long")).otherwise(0))


def mix_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """How much of each document the mix takes.

    Returns one row per document: the id, its ``size`` in words, the
    ``source_size`` and ``target`` of its source, and the words ``taken``,
    repeats counted. A null text has no words; documents without words are
    never taken; null is a source of its own. Rows that repeat id and text are
    drawn together. The same rows and seed give the same mix.
    """
    facts = stored(_drawable(docs, id_col, text_col, source_col, seed)
                   .select("_id", "_source", "_size", "_draw"), "mix-facts")
    return _copies(facts, _plan(facts, weights, most_copies)).select(
        F.col("_id").alias(id_col), F.col("_size").alias("size"), F.col("_plan_source_size").alias("source_size"),
        F.col("_plan_target").alias("target"), (F.col("_size") * F.col("_copies")).alias("taken"))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with all its columns."""
    own = _drawable(docs, id_col, text_col, source_col, seed)
    facts = stored(own.select("_source", "_size", "_draw"), "mix-facts")
    taken = _copies(own, _plan(facts, weights, most_copies)).where("_copies > 0")
    times = taken.withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return times.select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents by source."""
    return mix_report(read_table(spark, tables_dir, "documents"))
