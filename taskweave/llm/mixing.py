"""Mixing sources to target weights by entropy balancing.

Every document gets a rate: how many copies of it the mixture holds on
average.  Among all rates that meet each source's token target, entropy
balancing takes those that stay closest to one copy each (in relative
entropy).  These have the form ``exp(tilt * size)``, with one tilt per source
that solves the convex dual; distributed Newton steps find it.  The rates are
then rounded into whole copies so that each source still meets its target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskweave.session import materialize

#: No document is taken more often than this.
MAX_COPIES = 3
#: Newton stops when every source is this close to its target.
TOLERANCE = 1e-6
MAX_STEPS = 60
#: Documents of one size and source that are ranked together when rounding.
BLOCK = 10_000
#: Sets of changes that are followed up when a source is brought to its target.
TRIALS = 32


def token_count(text: Column) -> Column:
    """Number of runs of non-space characters; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Token target of every source: (source, source_size, target).

    Sources in code point order, NULL last, weigh 1, 2, 3, 1, 2, 3 and so on
    and share the tokens of the whole input by weight.  A target stops at
    ``MAX_COPIES`` times its source's size; what is left over goes to the
    others by weight.  ``sizes`` has the columns source, size and docs (how
    many documents have that size).
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (
        sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
        .withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
        .withColumn("most", MAX_COPIES * F.col("source_size"))
    )
    # Fill by level: the sources that reach their cap first come first.  A
    # source is capped if the share per weight left at its turn exceeds its cap.
    turn = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = turn.rowsBetween(Window.unboundedPreceding, -1), turn.rowsBetween(0, Window.unboundedFollowing)
    every = turn.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = sources.withColumn("level", left / F.sum("weight").over(after))
    free = F.col("level") * F.col("weight") <= F.col("most")
    level = level.withColumn("final", F.first(F.when(free, F.col("level")), True).over(every))
    target = F.least(F.col("most").cast("double"),
                     F.coalesce(F.col("final") * F.col("weight"), F.col("most").cast("double")))
    return level.select("source", "source_size", target.alias("target"))


def _rate(tilt: str = "tilt") -> Column:
    """Copies of a document per the tilt of its source, at most MAX_COPIES."""
    limit = F.lit(math.log(MAX_COPIES))
    return F.when(F.col(tilt) * F.col("size") >= limit, F.lit(float(MAX_COPIES))).otherwise(
        F.exp(F.col(tilt) * F.col("size")))


def balance(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Solve the dual for every source: ``targets`` with the column tilt.

    ``sizes`` (source, size, docs) counts the documents by size, which is all
    the dual depends on.  Each step is one aggregate over it, and compares the
    logs of taken and wanted tokens, which are nearly linear in the tilt; a step
    that leaves the interval known to hold the solution is replaced by its
    midpoint, so the search always ends.
    """
    top = math.log(MAX_COPIES)
    state = materialize(targets.select(
        "*", F.lit(0.0).alias("tilt"), F.lit(-50.0).alias("low"), F.lit(top).alias("high"),
        F.lit(False).alias("done")))
    rate = _rate()
    for _ in range(MAX_STEPS):
        mass = F.col("size") * F.col("docs")
        sums = (
            sizes.join(state.select("source", "tilt").withColumnRenamed("source", "of"),
                       F.col("source").eqNullSafe(F.col("of")))
            .groupBy("source").agg(
                F.sum(mass * rate).alias("taken"),
                F.sum(F.when(rate < MAX_COPIES, mass * F.col("size") * rate)).alias("slope"))
            .withColumnRenamed("source", "of")
        )
        gap = F.col("taken") - F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        over = F.ln(F.try_divide("taken", "target"))
        newton = F.col("tilt") - over * F.try_divide("taken", "slope")
        inside = newton.isNotNull() & (newton > low) & (newton < high)
        done = F.abs(gap) <= TOLERANCE * F.greatest(F.col("target"), F.lit(1.0))
        state = materialize(
            state.join(sums, F.col("source").eqNullSafe(F.col("of"))).select(
                "source", "source_size", "target",
                F.when(done, F.col("tilt")).when(inside, newton).otherwise((low + high) / 2).alias("tilt"),
                low.alias("low"), high.alias("high"), done.alias("done")))
        if state.where(~F.col("done")).isEmpty():
            break
    return state.select("source", "source_size", "target", "tilt")


def _round(counts: DataFrame) -> DataFrame:
    """Add rate and total: how many copies the documents of each size get
    together.  The fractional parts of the rates are summed along the sizes of
    a source, and each whole number passed is one more copy."""
    by_size = Window.partitionBy("source").orderBy("size", "block")
    part = _rate() - F.floor(_rate())
    passed = F.floor(F.sum(part * F.col("docs")).over(
        by_size.rowsBetween(Window.unboundedPreceding, 0)) + 0.5)
    plan = counts.select("*", _rate().alias("rate"), passed.alias("passed"))
    extra = F.col("passed") - F.lag("passed", 1, 0).over(by_size)
    return plan.withColumn("total", F.col("docs") * F.floor("rate") + extra).drop("passed")


def _correct(plan: DataFrame) -> DataFrame:
    """Bring each source's words to its target by changing total for a few sizes.

    From each eighth of an octave two sizes take part, the one that can take
    most words more and the one that can give most back, so a source has at
    most some 400 of them.  They are tried from long documents to short ones,
    keeping the ``TRIALS`` sets of changes that come closest to the target.
    """
    def most(room: Column) -> Column:
        return F.max(F.when(F.col("size") > 0, F.struct(
            (room * F.col("size")).alias("words"), "size", "block", "docs", "total")))

    by_class = plan.groupBy("source", F.floor(8 * F.log2(F.greatest("size", F.lit(1)))).alias("class")).agg(
        F.sum(F.col("size") * F.col("total")).alias("words"), F.max("target").alias("target"),
        most(MAX_COPIES * F.col("docs") - F.col("total")).alias("more"), most(F.col("total")).alias("less"))
    picked = F.array_compact(F.flatten(F.collect_list(F.array("more", "less"))))
    sources = by_class.groupBy("source").agg(
        (F.max("target") - F.sum("words")).alias("left"),
        F.sort_array(F.array_distinct(F.transform(picked, lambda x: F.struct(
            x["size"].alias("size"), x["block"].alias("block"), x["docs"].alias("docs"),
            x["total"].alias("total")))), asc=False).alias("sizes"))

    def state(left: Column, changes: Column) -> Column:
        return F.struct(F.abs(left).alias("miss"), left.alias("left"), changes.alias("changes"))

    def step(states: Column, x: Column) -> Column:
        def tried(s: Column) -> Column:
            fits = F.floor(s["left"] / x["size"])
            options = F.array_distinct(F.transform(F.array(F.lit(0).cast("long"), fits, fits + 1), lambda c: F.greatest(
                -x["total"], F.least(MAX_COPIES * x["docs"] - x["total"], c))))
            return F.transform(options, lambda c: state(s["left"] - c * x["size"], F.when(c == 0, s["changes"]).otherwise(
                F.concat(s["changes"], F.array(F.struct(
                    x["size"].alias("size"), x["block"].alias("block"), c.alias("change")))))))
        return F.slice(F.sort_array(F.flatten(F.transform(states, tried))), 1, TRIALS)

    start = F.array(state(F.col("left"), F.array().cast("array<struct<size:bigint,block:bigint,change:bigint>>")))
    changes = sources.select(
        F.col("source").alias("of"),
        F.explode(F.aggregate("sizes", start, step, lambda states: states[0]["changes"])).alias("x"))
    changes = changes.select("of", F.col("x.size").alias("of_size"), F.col("x.block").alias("of_block"), "x.change")
    on = (F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size"))
          & (F.col("block") == F.col("of_block")))
    return plan.join(changes, on, "left").withColumn(
        "total", F.col("total") + F.coalesce("change", F.lit(0))).drop("of", "of_size", "of_block", "change")


def mix_sources(docs: DataFrame) -> DataFrame:
    """How often the mixture takes each document of ``docs`` (doc_id, source,
    text): doc_id, source, size, source_size, target, rate and copies.

    Rounding settles for every size of a source how many copies its documents
    get together; they share them evenly, and a hash of doc_id picks those that
    get one more, so reruns agree.  A source comes within a few words of its
    target where whole copies allow it.
    Texts without words, or NULL, have size 0 and are kept once.  Repeated
    rows are documents of their own.
    """
    sized = materialize(docs.select("doc_id", "source", token_count(F.col("text")).alias("size")))
    sizes = materialize(sized.groupBy("source", "size").agg(F.count("*").alias("docs")))
    tilts = balance(sizes, source_targets(sizes))

    def with_source(left: DataFrame, right: DataFrame, *more: Column) -> DataFrame:
        right = right.withColumnRenamed("source", "of")
        on = F.col("source").eqNullSafe(F.col("of"))
        for c in more:
            on = on & c
        return left.join(right, on).drop("of")

    # Sizes that very many documents share are dealt to blocks, so that no
    # task ranks more than about BLOCK documents together.
    blocks = F.ceil(F.col("docs") / BLOCK)
    dealt = with_source(sized, sizes.select("source", F.col("size").alias("of_size"), blocks.alias("blocks")),
                        F.col("size") == F.col("of_size")).drop("of_size")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks"))).drop("blocks")
    counts = with_source(dealt.groupBy("source", "size", "block").agg(F.count("*").alias("docs")), tilts)
    plan = _correct(materialize(_round(counts)))
    plan = plan.select("source", F.col("size").alias("of_size"), F.col("block").alias("of_block"),
                       "source_size", "target", "rate", "docs", "total")
    rank = F.row_number().over(Window.partitionBy("source", "size", "block").orderBy(
        F.xxhash64("doc_id", F.lit(2)), "doc_id"))
    mixed = with_source(dealt.withColumn("rank", rank), plan,
                        F.col("size") == F.col("of_size"), F.col("block") == F.col("of_block"))
    copies = F.floor(F.col("total") / F.col("docs")) + (F.col("rank") <= F.col("total") % F.col("docs")).cast("long")
    return mixed.select("doc_id", "source", "size", "source_size", "target", "rate",
                        copies.alias("copies"))
