"""Mixing of sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downside.llm.shared import cut

WEIGHTS = (5, 2, 1)
SLICES = 4096
"""Slices of the shuffled order, and of the virtual time up to a mix's end, in
which words are added up before any running sum is formed."""

WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Each source's target from ``source`` and ``source_size``, one row per source.

    Sources in the order of their code points, null last, take ``weights`` in
    turn and divide ``share`` times the total size by them.  No target exceeds
    ``repeats`` times its source's size; the excess goes to the others by
    weight.  Every cap that holds is found in one pass over the sources in the
    order in which rising shares would reach it.
    """
    everything = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(everything) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    weighed = weighed.withColumn("cap", F.col("source_size") * float(repeats))
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    whole = Window.partitionBy()
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = weighed.withColumn("level", left / weight_left)
    level = level.withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(whole))
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return level.select("source", "source_size", target.alias("target"))


def _words_before(sized: DataFrame) -> DataFrame:
    """Adds ``words``, the sum of ``size`` over a source's shuffled documents up to and with each row.

    Sums of slices are added up first, so that no task holds a whole source.
    """
    rows = sized.withColumn("slice", F.pmod(F.shiftright("place", 40), F.lit(SLICES)))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("of_slice"))
    slices = slices.select(F.col("source").alias("_source"), F.col("slice").alias("_slice"), F.sum("of_slice").over(earlier).alias("before"))
    within = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    here = F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice"))
    summed = rows.withColumn("within", F.sum("size").over(within)).join(slices, here)
    return summed.select(*sized.drop("place").columns, (F.coalesce("before", F.lit(0)) + F.col("within")).alias("words"))


def _last_finish(turns: DataFrame, budget: float) -> float:
    """The virtual time at which documents taken in order of ``finish`` come closest to ``budget`` words.

    Only the slice of time that holds the limit is sorted.
    """
    turns = turns.withColumn("slice", F.least(F.floor(F.col("finish") * SLICES), F.lit(4 * SLICES)))
    totals = turns.groupBy("slice").agg(F.sum("size").alias("of_slice"))
    totals = totals.withColumn("upto", F.sum("of_slice").over(Window.orderBy("slice")))
    limit = totals.where(F.col("upto") >= budget - 0.5).orderBy("slice").first()
    if limit is None:
        return float("inf")
    missing = budget - (limit["upto"] - limit["of_slice"])
    run = turns.where(F.col("slice") == limit["slice"]).groupBy("finish").agg(F.sum("size").alias("size"))
    run = run.withColumn("distance", F.abs(F.sum("size").over(Window.orderBy("finish")) - missing))
    best = run.agg(F.min(F.struct("distance", "finish")).alias("best")).first()["best"]
    return best["finish"] if best["distance"] < missing else limit["slice"] / SLICES


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, repeats: int = 2, seed: int = 11, carried: tuple[str, ...] = ()) -> DataFrame:
    """How many words a mix of all sources takes from each document.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored, but
    those named in ``carried`` are returned with their rows.  A
    document's size is its number of words.  Every source lists its documents
    ``repeats`` times, each time in the same shuffled order.  A listed document's
    virtual finish time is the sum of its source's words up to it, divided by
    the source's target (see :func:`targets`).  Over all sources, documents are
    taken in the order of that time until the words taken are as close to the
    sum of the targets as they come.

    Returns per row ``doc_id``, ``size``, ``source_size``, ``target`` and
    ``taken`` (words taken, repeats counted).  Null texts have size 0, null
    sources are a source of their own, and repeated rows are documents of
    their own.  The order depends on ``doc_id`` and ``seed`` only, so reruns agree.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = cut(docs.select("doc_id", "source", *carried, size.alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("place")))
    shares = cut(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats))
    budget = shares.agg(F.sum("target")).first()[0] or 0.0

    shares = shares.withColumnRenamed("source", "_source")
    listed = _words_before(sized).join(shares, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    passes = [(F.col("words") + turn * F.col("source_size")) / F.when(F.col("target") > 0, F.col("target")) for turn in range(repeats)]
    listed = cut(listed.withColumn("finishes", F.array(*passes)))
    last = _last_finish(listed.where("size > 0").select("size", F.explode("finishes").alias("finish")), budget)
    times = F.size(F.filter("finishes", lambda finish: finish <= last))
    return listed.select("doc_id", *carried, "size", "source_size", "target", (times * F.col("size")).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that :func:`mix_sources` takes, each as often as it takes them.

    Rows are numbered first, so those that share a ``doc_id`` or have none
    count one by one.  Rows without words are left out.
    """
    rows = cut(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")))
    taken = mix_sources(rows.select("number", "row.doc_id", "row.text", "row.source"), carried=("number",), **settings)
    rows = rows.join(taken.where("taken > 0").select("number", F.expr("cast(taken / size AS int)").alias("times")), "number")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
