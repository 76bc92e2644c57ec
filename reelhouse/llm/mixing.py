"""Mixing of sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, followed by the
same documents again for each allowed repeat.  A copy finishes at the virtual
time (words of its source up to its end) / (the source's weight).  Serving the
copies in that order and stopping when the word budget is used up gives each
source its weighted share, and a source that runs dry leaves its share to the
others.

Running totals are taken per range of a source and shifted by the totals of
the ranges before it, so a source with a third of all rows is summed by many
tasks.  Only one row per source, and one per range and source, is gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.text import words
from reelhouse.session import materialize

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MAX_COPIES = 2


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
            copies: int = MAX_COPIES) -> DataFrame:
    """``source, source_size, weight, target``: the words each source gives to the mix.

    Sources in code-point order, NULL last, take ``weights`` in turn.  The mix
    holds ``budget`` times all words.  No source gives more than ``copies``
    times its size; what it cannot give is shared by weight among the rest.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(ordered) - 1) % len(weights)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size",
        F.get(F.array(*map(F.lit, weights)), turn).cast("double").alias("weight"),
        (F.col("source_size") * copies).alias("most"),
    )
    # Sources by the virtual time at which they run dry: as long as the first i
    # have run dry, the others share what is left, and that gives level i.
    drying = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    dried = F.coalesce(F.sum("most").over(drying.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    active = F.sum("weight").over(drying.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(every) * budget - dried) / active
    levels = totals.withColumn("level", level)
    stop = F.max(F.when(F.col("most") / F.col("weight") >= F.col("level"), F.col("level"))).over(every)
    return levels.withColumn("stop", stop).select(
        "source", "source_size", "weight",
        F.least(F.col("most").cast("double"), F.coalesce(F.col("stop") * F.col("weight"),
                                                         F.col("most").cast("double"))).alias("target"),
    )


def fair_mix(docs: DataFrame, id_column: str = "doc_id", weights: tuple[int, ...] = WEIGHTS,
             budget: float = BUDGET, copies: int = MAX_COPIES) -> DataFrame:
    """One row per document copy: ``id, source, size, source_size, target, copy, finish, taken``.

    ``taken`` is the number of the copy's words within the budget: all of them
    up to the end of the mix, a part for the copy that the end cuts, and 0
    after it.  Rows that share an id are one document with the sizes added up
    and the smallest source; a NULL text has size 0.  The shuffled order comes
    from a hash of the id, so reruns agree.
    """
    sizes = docs.select(
        F.col(id_column).alias("id"), F.col("source"),
        F.size(words(F.col("text"))).cast("long").alias("size"),
    ).groupBy("id").agg(F.min("source").alias("source"), F.sum("size").alias("size"))
    ranges = materialize(
        sizes.withColumn("place", F.xxhash64("id"))
        .repartitionByRange(F.col("source"), F.col("place"), F.col("id"))
        .withColumn("part", F.spark_partition_id())
    )
    queues = materialize(targets(ranges, weights, budget, copies))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.groupBy("part", "source").agg(F.sum("size").alias("held")).select(
        "part", F.struct("source").alias("queue"),
        F.coalesce(F.sum("held").over(before), F.lit(0)).alias("shift"),
    )
    within = Window.partitionBy("part", "source").orderBy("place", "id").rowsBetween(
        Window.unboundedPreceding, 0)
    placed = (
        ranges.withColumn("end", F.sum("size").over(within))
        .withColumn("queue", F.struct("source"))
        .join(materialize(shifts), ["part", "queue"])
        .join(queues.select(F.struct("source").alias("queue"), "source_size", "weight", "target"), "queue")
    )
    start = F.col("shift") + F.col("end") - F.col("size") + F.col("copy") * F.col("source_size")
    return placed.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy")
    ).select(
        "id", "source", "size", "source_size", "target", "copy",
        ((start + F.col("size")) / F.col("weight")).alias("finish"),
        F.least(F.col("size"), F.greatest(F.lit(0), F.round(F.col("target")).cast("long") - start))
        .alias("taken"),
    )


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The mix itself: input rows in serving order, a document taken twice standing twice.

    The copy that the end of the mix cuts is kept whole if at least half of it
    lies before the end.  Empty documents are part of no mix.
    """
    served = materialize(
        fair_mix(docs, id_column, **options)
        .where((F.col("taken") > 0) & (F.col("taken") * 2 >= F.col("size")))
        .groupBy(F.struct("id").alias("key")).agg(F.collect_list("finish").alias("finishes"))
    )
    return (
        docs.select(F.struct("*").alias("row"), F.struct(F.col(id_column).alias("id")).alias("key"))
        .join(served, "key")
        .select("row", F.explode("finishes").alias("finish"))
        .orderBy("finish", f"row.{id_column}")
        .select("row.*")
    )


def mix_report(docs: DataFrame) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words taken."""
    return fair_mix(docs).groupBy(F.col("id").alias("doc_id"), "size", "source_size", "target").agg(
        F.sum("taken").alias("taken"))
