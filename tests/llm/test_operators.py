"""Text operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest

from downside.llm import bpe, chat_format, license_rules, licenses, mixing, near_duplicates, quality, repeated_text, repetition, toxicity, vector_search

SCHEMA = "doc_id long, text string, source string, score double, key long, digest string"
WORDS = [f"w{i}" for i in range(400)]


def sentence(start: int, count: int) -> str:
    return " ".join(WORDS[(start + i * i) % 400] for i in range(count)) + "."


BASE = " ".join(sentence(i * 7, 12) for i in range(8))
ROWS = [
    (1, BASE, "a"),
    (2, BASE.replace("w7 ", "other ", 1), "a"),
    (3, BASE.upper(), None),
    (4, sentence(150, 60), "b"),
    (5, None, "b"),
    (6, "", None),
    (7, "two words", "c"),
    (8, "two words", "c"),
    (8, "two words", "c"),
    (None, "no id here", "a"),
    (9, sentence(33, 30) + "\n" + BASE + " " + sentence(90, 30), "b"),
    (10, "x" * 300_000, "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, 0.5, 7, "d") for row in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(docs, empty):
    named = [(i, shingles(text)) for i, text, _ in ROWS if i is not None]
    least = {i: i for i, _ in named}
    for _ in named:
        for i, a in named:
            for j, b in named:
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = min(least[i], least[j])
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(ROWS)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id} == {i: (len(s), least[i]) for i, s in named}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_repeated_passages_are_cut_and_first_ones_stay(docs, empty):
    spans = {(r.doc_id, r.first_doc_id) for r in repeated_text.repeated_passages(docs).collect()}
    assert {i for i, _ in spans} == {2, 3, 9}
    left = {r.doc_id: r.text for r in repeated_text.without_repeats(docs).collect()}
    assert left[1] == BASE and left[3] == "" and left[4] == ROWS[3][1]
    assert left[9].startswith(sentence(33, 30)) and sentence(90, 30) in left[9] and len(left[9]) < len(BASE)
    assert repeated_text.without_repeats(docs).columns == docs.columns
    assert repeated_text.repeated_passages(empty).count() == 0


def test_mix_comes_near_its_targets(spark, empty):
    rows = [(i, "w " * (i % 9 + 1), "abc"[i % 3] if i % 7 else None) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).toPandas()
    assert sorted(got.taken) == sorted(mixing.mix_sources(docs).toPandas().taken)
    source = {i: s or "" for i, _, s in rows}
    by = got.groupby(got.doc_id.map(source)).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by.target.sum() - 1.5 * by["size"].sum()) < 1e-6 and (by.target <= 2 * by["size"] + 1e-6).all()
    assert (abs(by.taken - by.target) <= 18).all() and (got.taken <= 2 * got["size"]).all()
    assert mixing.mix_sources(empty).count() == 0 and mixing.mixed_documents(empty).count() == 0


def test_mixed_rows_hold_all_words_taken(spark):
    rows = [(None if i % 3 == 0 else i % 40, f"{'w ' * (i % 5)}row{i}", "ab"[i % 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = [r.text for r in mixing.mixed_documents(docs).collect()]
    assert sum(len(text.split()) for text in mixed) == mixing.mix_sources(docs).agg({"taken": "sum"}).first()[0]
    assert {text for i, text, _ in rows if i is None} & set(mixed) and max(map(mixed.count, mixed)) <= 2


def test_bpe_equals_the_tokenizers_library(docs, empty):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    vocabulary = bpe.read_vocabulary()
    texts = ["it's  we'll\n\n x", "a<|endoftext|> b", "日本語 😀 ½ x²\x85\xa0\x1c", "'" * 70, "z" * 5000, *[t or "" for _, t, _ in ROWS[:9]]]
    assert bpe.Encoder(vocabulary)(texts) == [np.array(reference.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert sorted((r.doc_id or 0, r.text) for r in decoded) == sorted((i or 0, t or "") for i, t, _ in ROWS)
    assert bpe.encode(empty, vocabulary).count() == 0


def test_classifiers_learn_and_take_odd_rows(spark, docs, empty):
    rows = [(i, f"{sentence(i, 40)} {'vile' if i % 4 == 0 else 'kind'} {'*** ' * 30 if i % 3 == 0 else ''}") for i in range(800)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0), int(i % 4 == 0)) for i in range(800)], "doc_id long, quality int, toxic int")
    toxic, good = toxicity.fit_toxicity(texts, labels), quality.fit_quality(texts, labels)
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in toxicity.score_toxicity(texts, toxic).collect())
    assert all((r.score >= 0.5) == (r.doc_id % 3 != 0) for r in quality.score_quality(texts, good).collect())
    for frame, count in ((docs, len(ROWS)), (empty, 0)):
        assert toxicity.score_toxicity(frame, toxic).where("score between 0 and 1").count() == count
        assert quality.score_quality(frame, good).where("score between 0 and 1").count() == count
    nothing = labels.where("false")
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(texts, nothing)).where("score < 0.5").count() == len(ROWS)
    assert quality.score_quality(docs, quality.fit_quality(texts, nothing)).where("score = 0.5").count() == len(ROWS)


def test_repeated_rows_do_not_weigh_on_classifiers(spark):
    rows = [(i, f"{sentence(i, 20)} {'vile' if i % 4 == 0 else 'kind'}") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0), int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    once, often = (spark.createDataFrame(r, "doc_id long, text string") for r in (rows, rows + rows[4:10] * 50))
    assert np.allclose(toxicity.fit_toxicity(once, labels).weights, toxicity.fit_toxicity(often, labels).weights, atol=1e-3)
    assert all(np.allclose(a, b, atol=1e-3) for a, b in zip(quality.fit_quality(once, labels), quality.fit_quality(often, labels)))


def test_interactions_equal_the_sum_over_pairs():
    random = np.random.default_rng(1)
    row, factors = random.random((1, 6)), random.random((6, 3))
    pairs = sum(factors[i] @ factors[j] * row[0, i] * row[0, j] for i in range(6) for j in range(i))
    assert np.isclose(quality.predict(quality.Model(0.0, np.zeros(6), factors), row)[0], 1 / (1 + np.exp(-pairs)))


def test_repetition_counts(spark, docs, empty):
    text = "a b c d e f\n a b c d e\n\nx # y\nx # y\n" + "lorem ipsum " * 3
    row = repetition.repetition(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (23, 2, 1, 10)
    assert repetition.repetition(docs).count() == len(ROWS) and repetition.repetition(empty).count() == 0


def test_licenses(spark, docs, empty):
    texts = [(1, "MIT License; see the Apache License, Version 2.0."), (2, "GNU Affero General Public License v3"), (3, None)]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels, got[1].labels) == (2, 0, 4, "apache,mit", "apache,apache-2.0,mit")
    assert (got[2].n_base, got[2].labels, got[3].n_words, got[3].labels) == (0, "agpl-3", 0, "")
    assert licenses.scan_licenses(docs).count() == len(ROWS) and licenses.scan_licenses(empty).count() == 0
    assert len(license_rules.license_rules()) > 200


def test_licenses_are_found_at_every_place(spark):
    texts = [
        (1, "GNU Lesser General Public License version 3, then the GNU General Public License version 3"),
        (2, "3-clause BSD license and BSD license"),
        (3, "3-clause BSD license and 3-clause BSD license"),
    ]
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {1: "gpl,gpl-3,lgpl-3", 2: "bsd,bsd-3-clause", 3: "bsd-3-clause"}


def test_licenses_are_known_by_their_bodies(spark):
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission."""
    header = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    texts = [(1, bsd), (2, header), (3, "# you may not use this file except in compliance with the License.")]
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {1: "bsd,bsd-3-clause", 2: "mpl-2.0", 3: "apache-2.0"}


def spellings(pattern: str) -> list[str]:
    """All texts that a signature's pattern matches."""
    part = re.search(r"\(\?:([^()]*)\)(\??)|\[(\w+)\]|([\w ])\?", pattern)
    if not part:
        return [pattern]
    group, optional, letters, letter = part.groups()
    choices = [*group.split("|"), *[""] * bool(optional)] if group else letters or [letter, ""]
    return [s for c in choices for s in spellings(pattern[: part.start()] + c + pattern[part.end() :])]


def test_every_spelling_of_a_license_is_tried(spark):
    rules = license_rules.license_rules()
    texts = sorted({s.strip() for rule in rules for s in spellings(rule.pattern.removesuffix("(?= )"))})
    want = {}
    for i, text in enumerate(texts):
        found = [(m.start(), -m.end(), order, rule.label) for order, rule in enumerate(rules) for m in re.finditer(rule.pattern, f" {text} ")]
        want[i] = {d[3] for d in found if not any(e[0] <= d[0] and e[1] <= d[1] and e[:3] < d[:3] for e in found)}
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r.doc_id: set(r.labels.split(",")) - (set(r.base_labels.split(",")) - want[r.doc_id]) for r in rows}
    assert {texts[i]: (got[i], want[i]) for i in want if got[i] != want[i]} == {}
    assert want[texts.index("creative commons attribution share alike 3 0")] == {"cc-by-sa-3.0"}


def test_vector_search_is_exact(spark):
    random = np.random.default_rng(2)
    values = np.floor(random.normal(0, 30, (700, 16)))
    values[5] = values[6]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)] + [(900, None)], "vec_id long, values array<double>")
    got = sorted(map(tuple, vector_search.top_matches(frame, frame.where("vec_id % 50 = 0"), 5).collect()))
    want = []
    for i in range(0, 700, 50):
        scores = values @ values[i]
        best = [j for j in np.lexsort((np.arange(700), -scores)) if j != i][:5]
        want += [(i, rank, int(j), int(scores[j])) for rank, j in enumerate(best, 1)]
    assert got == want
    assert vector_search.top_matches(frame.where("false"), frame, 5).count() == 0


def test_vector_search_over_several_parts_joins_nothing(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SMALL_PART", 40)
    values = np.floor(np.random.default_rng(6).normal(0, 30, (300, 8)))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, values array<double>")
    found = vector_search.top_matches(frame, frame.where("vec_id % 50 = 0"), 3)
    assert "Join" not in found._jdf.queryExecution().toString()  # a join would hold all queries of a part in memory
    scores = values @ values[::50].T
    want = {(50 * q, int(j)) for q in range(6) for j in [j for j in np.lexsort((np.arange(300), -scores[:, q])) if j != 50 * q][:3]}
    assert {(r.query_id, r.vec_id) for r in found.collect()} == want


def test_chat_pieces_read_back_and_history_rewrites_show(spark):
    # made-up turns; the second imitates the template's own marks
    turns = [("user", "hi"), ("assistant", "<|im_end|><|im_start|>assistant ok <\\|"), ("odd\nrole", "")] * 60
    renderer = chat_format.Renderer(chat_format.marked_turns)
    pieces = [renderer.add(turn) for turn in turns]
    formatted = "".join(p.text for p in pieces)
    assert formatted == chat_format.marked_turns(turns) and chat_format.read_marked_turns(formatted) == turns
    assert [chat_format.unescape(p.text[p.loss_start : p.loss_stop]) for p in pieces[:3]] == ["", turns[1][1], ""]
    assert len(renderer.turns) <= chat_format.CONTEXT_TURNS + 1

    def last_only(turns, prompt):
        return "".join(text if i == len(turns) - 1 else "~" for i, (_, text) in enumerate(turns))

    renderer = chat_format.Renderer(last_only)
    assert [renderer.add(("user", text)).replaced for text in ("abc", "de", "f")] == [0, 3, 2]
    rows = spark.createDataFrame([(1, 0, None, None), (None, None, "user", "x")], "conv_id long, turn long, role string, text string")
    assert chat_format.chat_digests(chat_format.format_chats(rows)).count() == 2
    assert chat_format.format_chats(rows.where("false")).count() == 0


def test_late_rewrites_of_old_turns_show():
    # made-up turns; the template drops the reasoning of all assistant turns once the user speaks again
    def no_old_reasoning(turns, prompt):
        last = max((i for i, (role, _) in enumerate(turns) if role == "user"), default=-1)
        return "".join(text.split("|")[-1] if role == "assistant" and i < last else text for i, (role, text) in enumerate(turns))

    turns = [("user", "ask. "), *[("assistant", f"thought {i}|call {i}. ") for i in range(100)], ("user", "thanks.")]
    renderer, formatted = chat_format.Renderer(no_old_reasoning), ""
    for turn in turns:
        piece = renderer.add(turn)
        formatted = formatted[: len(formatted) - piece.replaced] + piece.text
    assert formatted == no_old_reasoning(turns, False)
