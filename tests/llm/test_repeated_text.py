"""Repeated passages against a plain search through all earlier texts, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from downside.llm import repeated_text

chance = random.Random(9)
LETTERS = "abcdefghijklmnopqrstuvwxyzé"


def prose(count: int, stops: bool = True) -> str:
    """``count`` made-up words that occur nowhere else, in sentences or without any stop."""
    out = []
    for _ in range(count):
        out.append("".join(chance.choices(LETTERS, k=7)) + ("." if stops and chance.random() < 0.1 else ""))
    return " ".join(out)


def plain(text: str) -> str:
    return re.sub(r"[^a-z0-9é]", "", text.lower())


@pytest.fixture(scope="module")
def pasted():
    """Texts with passages of 51 to 80 words of an earlier text pasted in at any place, even mid-sentence."""
    texts, passages = {}, {}
    for i in range(0, 120, 2):
        stops = i % 4 == 0
        texts[i] = prose(200, stops)
        words, begin = texts[i].split(" "), chance.randrange(100)
        passages[i + 1] = " ".join(words[begin : begin + chance.randrange(51, 80)])
        texts[i + 1] = f"{prose(chance.randrange(1, 40), stops)} {passages[i + 1].replace("a", "A")} {prose(chance.randrange(1, 40), stops)}"
    return texts, passages


def test_every_pasted_passage_is_found(spark, pasted):
    texts, passages = pasted
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    spans = repeated_text.repeated_passages(docs).collect()
    assert sorted(r.doc_id for r in spans) == sorted(passages)
    for row in spans:
        found = texts[row.doc_id][row.start : row.stop]
        earlier = [i for i in range(row.doc_id) if plain(found) in plain(texts[i])]
        assert earlier == [row.first_doc_id] == [row.doc_id - 1]
        assert row.n_words == len(found.split()) >= len(passages[row.doc_id].split()) - 2 * repeated_text.LONGEST_UNIT - repeated_text.CONTEXT_WORDS


def test_rows_of_one_id_are_cut_apart(spark):
    shared, clean, nameless = prose(60), prose(90), prose(70, stops=False)
    rows = [(1, shared), (5, f"{prose(30)} {shared}"), (5, clean), (None, nameless), (None, f"{nameless} {prose(30)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [r.text for r in repeated_text.without_repeats(docs).collect()]
    assert len(left) == 5 and {shared, clean} <= set(left)
    assert sum(plain(nameless)[200:300] in plain(text) for text in left) == 1
    assert sum(plain(shared)[200:300] in plain(text) for text in left) == 1


def test_clean_and_odd_texts_stay(spark, pasted):
    clean = [(i, prose(100, i % 2 == 0)) for i in range(40)] + [(50, None), (51, ""), (52, " \n "), (53, "short"), (54, "short")]
    docs = spark.createDataFrame(clean, "doc_id long, text string")
    assert repeated_text.repeated_passages(docs).count() == 0
    assert sorted(map(tuple, repeated_text.without_repeats(docs).collect())) == sorted(clean)
    within = spark.createDataFrame([(1, f"{clean[0][1]} {clean[1][1]}. {clean[0][1]}")], "doc_id long, text string")
    assert repeated_text.without_repeats(within).first().text.strip().startswith(clean[0][1])
    assert repeated_text.repeated_passages(within).first().n_words > 80
