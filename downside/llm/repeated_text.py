"""Removal of passages that repeat across documents, by hashing sentences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downside.llm.shared import cut, stored
from downside.llm.words import LOWER, SPACE, chunks, span_hashes, words

LEAST_WORDS = 20
"""Words that a run of repeated units needs to be removed.  Shorter runs are
stock phrases such as headings and license lines, which clean texts share."""

CONTEXT_WORDS = 8
"""A shorter unit is compared together with the units before it, up to so many
words, because short sentences recur by chance."""

LONGEST_UNIT = 11
"""Words in a row within which every text has a unit end.  A copied passage thus
loses at most so many words, and the context of its first unit, around the units
that it holds whole."""

_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?"]] = True
_KEPT = np.zeros(256, bool)
_KEPT[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _unit_ends(hashes: np.ndarray, natural: np.ndarray) -> np.ndarray:
    """Which words end a unit, where ``natural`` tells the last words of sentences, lines and texts.

    In each run of ``LONGEST_UNIT`` words without such an end the word of least
    hash ends a unit.  Only the run's own words decide that, so copies are cut
    alike whatever surrounds them.
    """
    values = np.where(natural, np.uint64(0), hashes | np.uint64(1))
    windows = len(values) - LONGEST_UNIT + 1
    ends = natural.copy()
    if windows > 0:
        least = values[:windows].copy()
        for i in range(1, LONGEST_UNIT):
            np.minimum(least, values[i : i + windows], out=least)
        for i in range(LONGEST_UNIT):
            ends[i : i + windows] |= values[i : i + windows] == least
    return ends


def _units(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """First row, borders between texts, and columns of the units of each run of texts.

    Lines are cut after sentence ends, and long sentences as :func:`_unit_ends`
    says.  Digests ignore case, space and punctuation.
    """
    for chunk in chunks(texts):
        data = LOWER[chunk.data]
        found = words(chunk)
        count = len(found.starts)
        kept = _KEPT[data]
        places = np.concatenate([[0], np.cumsum(kept)])
        natural = np.zeros(count + 1, bool)
        natural[found.firsts] = True
        natural = natural[1:]
        if count:
            lines = np.cumsum(data == 10)
            natural[:-1] |= _STOP[data[found.ends[:-1] - 1]] | (lines[found.starts[1:]] != lines[found.starts[:-1]])
        ends = _unit_ends(span_hashes(data[kept], places[found.starts], places[found.ends]), natural)
        end = np.flatnonzero(ends) + 1
        begin = np.append(0, end[:-1])[: len(end)]  # the first word of each unit
        lists = np.searchsorted(begin, found.firsts)
        text = np.repeat(np.arange(len(lists) - 1), np.diff(lists))
        back = np.searchsorted(begin, end - CONTEXT_WORDS, "right") - 1
        back = np.clip(back, lists[text], np.arange(len(begin)))
        starts, stops = found.starts[begin[back]], found.ends[end - 1] if count else found.ends
        digests = span_hashes(data[kept], places[starts], places[stops]).view(np.int64)
        # offsets count code points, so that substr() cuts where they say
        points = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
        base, word = points[chunk.offsets[text]], found.firsts[text]
        columns = [points[starts] - base, points[stops] - base, begin[back] - word, end - word]
        yield chunk.first, lists, [digests, *(c.astype(np.int32) for c in columns)]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, (digests, *_) in _units(batch.column(0)):
            yield pa.RecordBatch.from_arrays([pa.array(digests)], ["digest"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, lists, columns in _units(batch.column(2)):
            counts = np.diff(lists)
            rows = pa.array(first + np.repeat(np.arange(len(counts)), counts))
            units = np.arange(len(columns[0])) - np.repeat(lists[:-1], counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(units.astype(np.int32)), *map(pa.array, columns)],
                ["row", "doc_id", "unit", "digest", "start", "stop", "word", "last_word"],
            )


def _passages(rows: DataFrame, least_words: int) -> DataFrame:
    """Runs of units of ``rows`` (``row``, ``doc_id``, ``text``) that occur earlier, by ``row``."""
    digests = rows.select("text").mapInArrow(_digests, "digest long")
    repeated = cut(digests.groupBy("digest").count().where("count > 1").select("digest"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    units = rows.select("row", "doc_id", "text").mapInArrow(
        _places, f"row long, doc_id {kind}, unit int, digest long, start int, stop int, word int, last_word int"
    )
    units = cut(units.join(repeated, "digest"))
    firsts = cut(units.groupBy("digest").agg(F.min(F.struct("doc_id", "row", "unit", "stop", "last_word")).alias("first")))
    again = units.join(firsts, "digest").where("row <> first.row OR unit <> first.unit")
    inside = F.col("row") == F.col("first.row")  # what is kept may overlap the context of its repeat
    again = again.select(
        "row",
        "doc_id",
        "unit",
        "stop",
        "last_word",
        F.when(inside, F.greatest("start", "first.stop")).otherwise(F.col("start")).alias("start"),
        F.when(inside, F.greatest("word", "first.last_word")).otherwise(F.col("word")).alias("word"),
        F.col("first.doc_id").alias("first_doc_id"),
    )
    order = Window.partitionBy("row").orderBy("unit")
    runs = again.withColumn("run", F.col("unit") - F.row_number().over(order)).groupBy("row", "run")
    runs = runs.agg(
        F.first("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        (F.max("last_word") - F.min("word")).alias("n_words"),
        F.min("first_doc_id").alias("first_doc_id"),
    )
    return runs.where(F.col("n_words") >= least_words)


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The passages of ``docs`` that repeat earlier text.

    Takes ``doc_id``, of any type that has an order, and ``text``; other columns are ignored.  Texts are cut
    into lines, those into sentences, and long ones further.  Of each unit, compared without case,
    white space and punctuation, the occurrence with the smallest ``doc_id``
    and then the smallest offset is kept.  Runs of further occurrences with
    ``least_words`` words or more are returned: ``doc_id``, ``start`` and
    ``stop`` (offsets in code points, from 0, the end excluded), ``n_words``
    and ``first_doc_id``, the least document that the run's units come from.

    A copied passage of ``least_words + 2 * LONGEST_UNIT + CONTEXT_WORDS`` words, 50 by
    default, is always found, wherever it was pasted, but for some words at either end.
    Null and empty texts have no units.  Every row is a text of its own: of
    rows that share a ``doc_id``, one ranks first, and repeats in the others are
    returned under the same ``doc_id``.  Rows without ``doc_id`` rank before all others.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return _passages(rows, least_words).select("doc_id", "start", "stop", "n_words", "first_doc_id")


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the passages of :func:`repeated_passages` cut out of ``text``.

    All rows and columns stay; ``n_chars``, where there is one, counts the new
    text.  Texts that consist of repeats become empty.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("whole")))
    found = _passages(rows.select("row", "whole.doc_id", "whole.text"), least_words)
    spans = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    rows = rows.join(spans, "row", "left")
    begins = F.concat(F.array(F.lit(0)), F.transform("spans", lambda s: s["stop"]))
    ends = F.concat(F.transform("spans", lambda s: s["start"]), F.array(F.length("whole.text")))
    pieces = F.transform(F.arrays_zip(begins.alias("a"), ends.alias("b")), lambda s: F.col("whole.text").substr(s["a"] + 1, s["b"] - s["a"]))
    text = F.when(F.col("spans").isNull(), F.col("whole.text")).otherwise(F.array_join(pieces, ""))
    changed = {"text": F.col("rest"), "n_chars": F.length("rest")}
    columns = [changed.get(f.name, F.col("whole")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema]
    return rows.select("whole", text.alias("rest")).select(columns)
