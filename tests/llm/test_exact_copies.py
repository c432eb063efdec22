"""Exact copies against a brute-force version, on small rows and whole tables."""

from __future__ import annotations

import collections
import hashlib

import pytest

from downside.llm import exact_copies, jobs

LONG = "the same beginning " * 20
ROWS = [
    (1, "a text", "x"),
    (2, "a text", None),
    (3, "A text", "x"),
    (4, None, "x"),
    (5, "", "x"),
    (6, LONG + "one", "x"),
    (7, LONG + "two", "x"),
    (8, LONG + "one", "x"),
    (8, LONG + "one", "x"),
    (None, "a text", "x"),
    (None, "no id", "x"),
    (9, "é" * 200_000, "x"),
    (10, "é" * 200_000, "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The columns beside ``doc_id`` and ``text`` share names with what the operator computes."""
    schema = "doc_id long, text string, digest string, row int, length int, kept boolean"
    return spark.createDataFrame([(*r, 7, 7, False) for r in ROWS], schema)


def test_groups_match_brute_force(docs):
    members = collections.defaultdict(list)
    for i, text, _ in ROWS:
        members[text or ""].append(i)
    got = exact_copies.exact_copies(docs, ["digest", "row"]).collect()
    want = [(i or 0, max((j for j in members[t or ""] if j), default=None), len(members[t or ""]), d, 7) for i, t, d in ROWS]
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.digest, r.row) for r in got if r.keep_id) == sorted((w for w in want if w[1]), key=lambda w: (w[0], w[1], w[2], w[3] or ""))
    assert [(r.keep_id, r.group_size, r.kept) for r in got if r.keep_id is None] == [(None, 1, True)]
    kept = [r for r in got if r.kept]
    assert len(kept) == len(members) and all(r.doc_id == r.keep_id for r in kept)


def test_one_whole_row_of_each_text_stays(docs):
    left = exact_copies.without_copies(docs)
    assert left.schema == docs.schema
    assert sorted(r.text or "" for r in left.collect()) == sorted({t or "" for _, t, _ in ROWS})
    assert exact_copies.without_copies(docs.where("false")).count() == 0


def test_job_covers_the_table(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    digests = [hashlib.sha256((r.text or "").encode()).hexdigest() for r in rows]
    sizes, last = collections.Counter(digests), {}
    for row, digest in zip(rows, digests):
        last[digest] = max(last.get(digest, row.doc_id), row.doc_id)
    want = sorted((r.doc_id, last[d], sizes[d], d) for r, d in zip(rows, digests))
    got = jobs.copied_documents(spark, odd)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got.collect()) == want
    assert got.where("kept").count() == len(sizes)
