"""Quality rules on how much of a text repeats itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downside.llm.words import Chunk, Words, chunks, constants, mix, span_hashes, windows, words

LIMITS = {5: 0.20, 7: 0.18, 10: 0.15}
"""For runs of so many words, the share of a text's characters that may stand in repeated ones."""

LINE_LIMIT = 0.30
"""The share of a text's characters that may stand in repeated lines."""

REPEAT_WORDS = 5
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[*b"#*$%&|<>"]] = True

COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = [f"repeated_{size}_share" for size in LIMITS] + ["repeated_line_share"]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def _covered(hashes: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Which words stand in a run of ``size`` words that its text holds twice or more."""
    edges = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes) >= size:
        runs = np.flatnonzero(rows[: len(rows) - size + 1] == rows[size - 1 :])
        again = runs[_repeated(mix(windows(hashes, size)[runs] ^ constants(1, size)[0]) ^ mix(rows[runs].astype(np.uint64)))]
        np.add.at(edges, again, 1)
        np.add.at(edges, again + size, -1)
    return np.cumsum(edges)[:-1] > 0


def _lines(chunk: Chunk, found: Words, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the lines that equal an earlier one, and the characters in lines that occur twice or more."""
    count = chunk.last - chunk.first
    breaks = np.flatnonzero(chunk.data == 10)
    row = np.searchsorted(chunk.offsets, breaks, "right") - 1
    starts = np.concatenate([chunk.offsets[:-1], breaks + 1])
    rows = np.concatenate([np.arange(count), row])
    order = np.lexsort((starts, rows))
    starts, rows = starts[order], rows[order]
    last = np.append(rows[1:] != rows[:-1], True)
    stops = np.where(last, chunk.offsets[rows + 1], np.append(starts[1:], 0) - 1)
    full = np.searchsorted(found.starts, stops) > np.searchsorted(found.starts, starts)
    starts, stops, rows = starts[full], stops[full], rows[full]
    keys = span_hashes(chunk.data, starts, stops) ^ mix(rows.astype(np.uint64))
    distinct = np.unique(keys, return_index=True)[1]
    again = np.bincount(rows, minlength=count) - np.bincount(rows[distinct], minlength=count)
    return again, np.bincount(rows, (points[stops] - points[starts]) * _repeated(keys), count)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column(1)):
            count = chunk.last - chunk.first
            found = words(chunk)
            sizes = np.diff(found.firsts)
            rows = np.repeat(np.arange(count), sizes)
            hashes = span_hashes(chunk.data, found.starts, found.ends)
            points = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
            lengths = points[found.ends] - points[found.starts]
            chars = np.bincount(rows, lengths, count)
            symbols = np.concatenate([[0], np.cumsum(_SYMBOL[chunk.data])])
            covered = {size: _covered(hashes, rows, size) for size in {REPEAT_WORDS, *LIMITS}}
            dup_lines, line_chars = _lines(chunk, found, points)
            counts = [sizes, chars, np.diff(symbols[chunk.offsets]), dup_lines, np.bincount(rows, covered[REPEAT_WORDS], count)]
            shares = [np.bincount(rows, lengths * covered[size], count) / np.maximum(chars, 1) for size in LIMITS]
            shares.append(line_chars / np.maximum(np.diff(points[chunk.offsets]), 1))
            columns = [pa.array(c.astype(np.int64)) for c in counts] + [pa.array(s.astype(np.float64)) for s in shares]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, count), *columns], ["doc_id", *COLUMNS, *SHARES])


def repetition(docs: DataFrame) -> DataFrame:
    """How much of each whole ``text`` repeats, and whether the rules keep it.

    One row per input row; columns other than ``doc_id`` and ``text`` are
    ignored.  Counts are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in runs of five that occur twice or more).
    Shares of characters follow for each length of ``LIMITS`` and for lines.
    ``base_failed`` marks texts of under ten words, or with over a fifth of
    their words repeated; ``kept`` those that pass this and every limit.
    Null and empty texts have no words, so they fail.
    """
    schema = "doc_id long, " + ", ".join([f"{c} long" for c in COLUMNS] + [f"{c} double" for c in SHARES])
    measured = docs.select("doc_id", "text").mapInArrow(_measure, schema)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    within = F.lit(True)
    for share, limit in zip(SHARES, [*LIMITS.values(), LINE_LIMIT]):
        within = within & (F.col(share) <= limit)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & within)
