"""Exact copies of texts, found by ever finer groups with built-in functions alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downside.llm.shared import cut

BEGINNING = 128
"""Characters of a text that its second group looks at."""

SLOTS = 1 << 24
"""Places of the table that tells which lengths and beginnings occur more than
once.  It has 64 of them in a row, so it never holds more than 262,144 rows,
whatever the corpus, and can be sent to every executor."""

LARGE = 1000
"""A group with more than one in so many of all rows is large.  There can be no
more such groups than this number, so they are sent to every executor, and their
rows stay where they are."""


def exact_copies(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Groups of rows whose ``text`` is the same, byte for byte.

    Takes ``doc_id``, of any type that has an order, and ``text``.  Returns one
    row per input row: ``doc_id``, the columns named in ``carried``,
    ``keep_id`` (the largest ``doc_id`` of the group), ``group_size`` and
    ``kept``, true for exactly one row of each group, which has that ``doc_id``.
    Null texts count as empty, and empty texts are copies of each other.  Rows
    without ``doc_id`` rank below all others.

    Rows are grouped by length and by a hash of their beginning, both known
    after one look.  Only texts whose length and beginning occur again are
    hashed in full.  Texts never leave the task that reads them: which groups
    survive is told by a table of bits with a fixed size.  Two groups may share
    a bit; that costs a hash, and the full hash tells them apart.
    """
    text = F.coalesce("text", F.lit(""))
    slot = F.pmod(F.xxhash64("length", "beginning"), F.lit(SLOTS))
    sized = (F.octet_length(text).alias("length"), F.xxhash64(F.substring(text, 1, BEGINNING)).alias("beginning"))
    again = docs.select(*sized).groupBy("length", "beginning").count().where("count > 1").select(slot.alias("slot"))
    bits = again.groupBy(F.shiftright("slot", 6).alias("line")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 AS int)))").alias("bits"))

    rows = docs.select("doc_id", F.struct(*carried).alias("carried") if carried else F.lit(0).alias("carried"), text.alias("text"), *sized)
    rows = rows.withColumn("slot", slot).withColumn("line", F.shiftright("slot", 6)).join(F.broadcast(bits), "line", "left")
    survives = F.coalesce(F.expr("getbit(bits, cast(slot & 63 AS int))"), F.lit(0)) == 1
    rows = cut(
        rows.select(
            "doc_id",
            "carried",
            F.monotonically_increasing_id().alias("row"),
            F.when(survives, F.unhex(F.sha2("text", 256))).alias("digest"),
        )
    )
    groups = rows.where("digest IS NOT NULL").groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size"))
    groups = cut(groups.select("digest", "last", "group_size", (F.col("group_size") * LARGE > rows.count()).alias("large")))
    large, small = F.broadcast(groups.where("large")), groups.where("NOT large")
    rest = rows.where("digest IS NOT NULL").join(large, "digest", "left_anti")
    named = [F.col(f"carried.{name}").alias(name) for name in carried]
    found = rows.join(large, "digest").unionByName(rest.join(small, "digest")).select(
        "doc_id", *named, F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept")
    )
    alone = rows.where("digest IS NULL").select(
        "doc_id", *named, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    return found.union(alone)


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that :func:`exact_copies` keeps."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("whole"))
    return exact_copies(rows, ["whole"]).where("kept").select("whole.*")
