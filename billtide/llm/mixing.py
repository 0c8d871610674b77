"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a random but repeatable order, run
through again if its target exceeds its size. A copy of a document gets a virtual
finish time: the words its source has sent up to the middle of the copy, divided
by the source's target. Sources then advance at speeds in the ratio of their
weights. All copies of all sources, in the order of their finish times, are cut
where their words reach the total budget, at a time of about 1. Counting to the
middle of a copy lets each source end within half a document of its share.

Running totals are taken within random slices of a source and over the slices'
sums, so no task holds a whole source, however large. The cut is found the same
way: from the sums of narrow ranges of time, and in order only within the range
that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billtide.llm.common import stage, without

MAX_EPOCHS = 3
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words (runs between ASCII white space); 0 for a null text."""
    trimmed = F.regexp_replace(text, r"^[\x20\x09-\x0D]+", "")
    return F.coalesce(
        F.when(F.length(trimmed) == 0, 0).otherwise(F.size(F.split(F.rtrim(F.regexp_replace(trimmed, r"[\x20\x09-\x0D]+", " ")), " "))), F.lit(0)
    ).cast("long")


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS, budget: float | None = None) -> DataFrame:
    """Share a budget over sources by weight, none above ``max_epochs`` times its size.

    ``sizes`` has one row per source: source, source_size, weight (above 0). What
    a capped source cannot take goes to the others by weight, until none is above
    its cap. The budget is the total size unless given. Adds ``target``. Each
    round reads one row of totals; rounds end when no further source is capped.
    """
    cap = F.col("source_size") * float(max_epochs)
    level, capped = None, -1
    while True:
        over = F.lit(False) if level is None else F.col("weight") * level >= cap
        row = sizes.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(over, cap).otherwise(0.0)).alias("capped"),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight"))).alias("weight"),
            F.count(F.when(over, 1)).alias("n"),
        ).first()
        if row["n"] == capped or not row["weight"]:
            break
        capped = row["n"]
        wanted = float(row["total"] if budget is None else budget)
        level = max(0.0, wanted - row["capped"]) / row["weight"]
    return sizes.withColumn("target", F.least(F.col("weight") * F.lit(level or 0.0), cap))


def mix(docs: DataFrame, targets: DataFrame, seed: int = 7, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Finish times of the copies that the mix takes.

    ``docs``: doc_id, source, size (one row per document). ``targets``: source,
    source_size, target; the targets add up to the budget. Returns the columns of
    ``docs`` with source_size, target and ``finish_times``, an array with one entry
    for each copy taken (up to ``max_epochs``; empty if none). Older columns called
    source_size, target or finish_times give way. A null source is a source of its
    own; one without a target sends nothing. Documents without words take no budget
    and are taken once if their turn comes.
    """
    docs = without(docs, ["source_size", "target", "finish_times"])
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    keyed = docs.withColumn("__order", order).withColumn("__slice", F.pmod("__order", F.lit(SLICES)))
    slices = keyed.groupBy("source", "__slice").agg(F.sum("size").alias("__sum"))
    before = Window.partitionBy("source").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col("source").alias("__of"), F.col("__slice").alias("__at"), F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy("source", "__slice").orderBy("__order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = keyed.withColumn("__within", F.sum("size").over(within))
    placed = placed.join(slices, placed["source"].eqNullSafe(slices["__of"]) & (placed["__slice"] == slices["__at"]), "left")
    aims = targets.select(F.col("source").alias("__for"), "source_size", "target")
    placed = placed.join(aims, placed["source"].eqNullSafe(aims["__for"]))
    sent = F.col("__before") + F.col("__within") - F.col("size") / 2.0
    epochs = F.sequence(F.lit(0), F.when(F.col("size") > 0, max_epochs - 1).otherwise(0))
    finish = F.transform(epochs, lambda epoch: (epoch * F.col("source_size") + sent) / F.greatest(F.col("target"), F.lit(1e-9)))
    queued = stage(placed.select(*docs.columns, "source_size", "target", finish.alias("finish_times")), "finish-times")
    return _cut_at_budget(queued, targets.agg(F.round(F.sum("target"), 6)).first()[0] or 0.0)


def _cut_at_budget(queued: DataFrame, budget: float) -> DataFrame:
    """Keep the first copies by finish time whose words make up the budget; the one across it stays if half of it fits."""
    copies = queued.select("size", "doc_id", F.explode("finish_times").alias("time"))
    copies = copies.withColumn("range", F.floor(F.least("time", F.lit(2.0)) * SLICES))
    ranges = copies.groupBy("range").agg(F.sum("size").alias("sum"))  # two for each slice at most
    upto = ranges.withColumn("upto", F.sum("sum").over(Window.orderBy("range")))
    crossing = upto.where(F.col("upto") > budget).orderBy("range").first()
    if crossing is None:
        return queued
    running = F.lit(crossing["upto"] - crossing["sum"]) + F.sum("size").over(Window.orderBy("time", "doc_id"))
    inside = copies.where(F.col("range") == crossing["range"]).withColumn("running", running)
    last = inside.where(F.col("running") - F.col("size") / 2.0 <= budget).agg(F.max(F.struct("time", "doc_id")).alias("last")).first()["last"]
    if last is None:
        return queued.withColumn("finish_times", F.filter("finish_times", lambda at: at < crossing["range"] / SLICES))
    end = F.struct(F.lit(last["time"]).alias("time"), F.lit(last["doc_id"]).cast(queued.schema["doc_id"].dataType).alias("doc_id"))
    return queued.withColumn("finish_times", F.filter("finish_times", lambda at: F.struct(at.alias("time"), F.col("doc_id").alias("doc_id")) <= end))


def weights_in_turn(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Total size per source, with weights given in turn to the sources by code point, null last."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))


def mixed_documents(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents in the order of the mix, each as often as it was taken.

    ``mixed`` comes from ``mix``. Rows keep the columns of ``docs`` and are
    range-sorted by finish time over the written files.
    """
    taken = mixed.select(F.col("doc_id").alias("__doc"), F.explode("finish_times").alias("__finish"))
    joined = docs.join(taken, docs[id_col].eqNullSafe(taken["__doc"]))
    return without(joined.orderBy("__finish", "__doc"), ["__doc", "__finish"])
