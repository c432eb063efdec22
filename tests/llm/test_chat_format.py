"""Assistant texts are found under templates that open a reasoning block or rewrite history; all turns are made up."""

from __future__ import annotations

import hashlib

from downside.llm import chat_format


def reasoning(turns, prompt):
    """Opens a block in its prompt that finished turns do not have."""
    return "".join(f"[{role}]{text}[/]" for role, text in turns) + "[assistant]<think>" * prompt


def folding(turns, prompt):
    """Shows the reasoning of the last assistant turn only."""
    last = max((i for i, (role, _) in enumerate(turns) if role == "assistant"), default=-1)
    return "".join(f"[{role}]{text.split('|')[-1] if i < last else text}[/]" for i, (role, text) in enumerate(turns))


TURNS = [("user", "one"), ("assistant", "thought|1"), ("user", "two"), ("assistant", "[/]2"), ("assistant", ""), ("assistant", "one[/]")]


def test_each_assistant_text_has_its_place():
    for template in (reasoning, folding, chat_format.marked_turns):
        renderer, formatted = chat_format.Renderer(template), ""
        for role, text in TURNS:
            piece = renderer.add((role, text))
            formatted = formatted[: len(formatted) - piece.replaced] + piece.text
            shown = piece.text[piece.loss_start : piece.loss_stop]
            assert chat_format.unescape(shown) == (text if role == "assistant" else "")
        assert formatted == template(TURNS, False)


def test_places_after_rewrites():
    text, places = chat_format.format_whole(TURNS, folding)
    assert text == folding(TURNS, False) and [text[i:j] for i, j in places] == ["1", "[/]2", "", "one[/]"]


def test_texts_without_a_place_are_flagged():
    piece = chat_format.Renderer(lambda turns, prompt: "".join(text[::-1] * 2 for _, text in turns)).add(("assistant", "abc"))
    assert (piece.text, piece.loss_start, piece.loss_stop) == ("cbacba", None, None)


def test_digests_match_brute_force(spark, odd):
    rows = spark.read.parquet(f"{odd}/conversations.parquet")
    chats = {}
    for r in sorted(rows.collect(), key=lambda r: (r.turn is not None, r.turn or 0, r.role or "", r.text or "")):
        chats.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    got = {r.conv_id: r for r in chat_format.chat_digests(chat_format.format_chats(rows)).collect()}
    assert set(got) == set(chats)
    for i, turns in chats.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        everything = "".join(f"{role}\n{text}\n" for role, text in turns)
        want = (len(turns), hashlib.sha256(everything.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert tuple(got[i])[1:5] == want and got[i].formatted_chars == len(chat_format.marked_turns(turns))
