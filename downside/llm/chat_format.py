"""Chat formatting with each turn's place found from the template's output alone."""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
"""Role and text."""

Template = Callable[[list[Turn], bool], str]
"""Renders turns as one string; with the flag set, a header for the assistant's next turn follows.

A template that never changes what it made of earlier turns may say so by an
attribute ``append_only``, see :class:`Renderer`.
"""

CONTEXT_TURNS = 64
"""Turns after which a conversation's rendering may start afresh, see :class:`Renderer`."""


def escape(text: str) -> str:
    r"""Puts a backslash into every ``<|``, so that no text holds a control string; undone by :func:`unescape`."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def marked_turns(turns: list[Turn], prompt: bool = False) -> str:
    """The default template: each turn between start and end marks, its role on the first line."""
    parts = [f"<|im_start|>{escape(role.encode('unicode_escape').decode())}\n{escape(text)}<|im_end|>\n" for role, text in turns]
    return "".join(parts) + "<|im_start|>assistant\n" * prompt


marked_turns.append_only = True


def read_marked_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`marked_turns` was given."""
    found = re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted, re.DOTALL)
    return [(unescape(role).encode().decode("unicode_escape"), unescape(text)) for role, text in found]


def text_place(template: Template, turns: list[Turn], at: int, output: str) -> tuple[int, int] | None:
    """Where the text of turn ``at`` stands in ``output``, the rendering of ``turns``.

    The turns are rendered once more with a single character that occurs nowhere in that
    text's place.  What comes before and after it surrounds the text as well.
    None if the template leaves the text out, shows it twice, or changes what
    surrounds it with what it says.
    """
    mark = next(chr(code) for code in range(0xE000, 0xF900) if chr(code) not in output)  # characters for private use
    before, found, after = template([*turns[:at], (turns[at][0], mark), *turns[at + 1 :]], False).partition(mark)
    fits = len(before) + len(after) <= len(output) and output.startswith(before) and output.endswith(after)
    return (len(before), len(output) - len(after)) if found and mark not in after and fits else None


def format_whole(turns: list[Turn], template: Template = marked_turns) -> tuple[str, list[tuple[int, int] | None]]:
    """A conversation's final text, and the place of each assistant text in it after all rewrites.

    None stands for an assistant text without a place, see :func:`text_place`.
    """
    output = template(turns, False)
    return output, [text_place(template, turns, i, output) for i, (role, _) in enumerate(turns) if role == "assistant"]


class Piece(NamedTuple):
    """What a turn adds to the output, and how much of the earlier output it replaces."""

    text: str
    replaced: int
    loss_start: int | None
    loss_stop: int | None


class Renderer:
    """Renders growing prefixes of one conversation and compares each output with the one before.

    What comes after the common beginning belongs to the new turn.  If the
    old output is not wholly kept, the template rewrites history.

    A template may rewrite any earlier turn at any time, so it is given all of
    them, unless it is declared ``append_only``.  Then long conversations are
    not rendered from their start every time.  After
    ``CONTEXT_TURNS`` turns the last turn alone is tried as the context; it is
    used from then on if the next turn looks the same after it.  If not, the
    template needs more history, and the whole context is kept twice as long.
    """

    def __init__(self, template: Template):
        self.template, self.turns, self.shown, self.limit = template, [], template([], False), CONTEXT_TURNS if getattr(template, "append_only", False) else float("inf")
        self.opening = self.shown

    def add(self, turn: Turn) -> Piece:
        output = self.template([*self.turns, turn], False)
        common = len(self.shown) if output.startswith(self.shown) else len(os.path.commonprefix([self.shown, output]))
        start = stop = common
        if turn[0] == "assistant":
            place = text_place(self.template, [*self.turns, turn], len(self.turns), output)
            start, stop = place or (None, None)
            common = min(common, start) if place else common  # a piece holds its text whole
        piece, replaced = output[common:], len(self.shown) - common
        if start is not None:
            start, stop = start - common, stop - common
        if not self.turns and self.opening:
            piece = self.opening + piece
            if start is not None:
                start, stop = start + len(self.opening), stop + len(self.opening)
        self._keep(turn, output, output[common:], replaced)
        return Piece(piece, replaced, start, stop)

    def _keep(self, turn: Turn, output: str, piece: str, replaced: int) -> None:
        if len(self.turns) >= self.limit:
            before, after = self.template(self.turns[-1:], False), self.template([self.turns[-1], turn], False)
            if not replaced and after.startswith(before) and after[len(before) :] == piece:
                self.turns, self.shown = [self.turns[-1], turn], after
                return
            self.limit *= 2
        self.turns.append(turn)
        self.shown = output


def format_chats(turns: DataFrame, template: Template = marked_turns) -> DataFrame:
    """Formats conversations, one row per turn in order.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Returns ``conv_id``, ``piece`` (what the turn adds to the output),
    ``replaced`` (characters at the end of the earlier output that the template
    took back; 0 unless it rewrites history), and ``loss_start`` and
    ``loss_stop``, the place of an assistant's text in ``piece`` (equal for other
    turns, null if the text has no place of its own, see :func:`text_place`).  The pieces of a
    conversation make up its formatted text.  Where a template rewrites
    history, :func:`format_whole` gives the places in the final text.

    Null roles and texts are empty.  Turns of equal number follow by role and text, so repeated rows
    are repeated turns; a null number comes first.  Rows without ``conv_id``
    are one conversation.  Turns stream through a task one by one, so with
    an ``append_only`` template a very long conversation needs time there but no
    memory.  Any other template renders the whole conversation for every turn.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, renderer = None, None
        for batch in batches:
            ids, pieces = batch.column(0).to_pylist(), []
            for conv_id, role, text in zip(ids, batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if renderer is None or conv_id != current:
                    current, renderer = conv_id, Renderer(template)
                pieces.append(renderer.add((role, text)))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*pieces), (pa.string(), pa.int64(), pa.int64(), pa.int64()))]
            if pieces:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["conv_id", *Piece._fields])

    named = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = named.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    out = ordered.mapInArrow(task, "conv_id long, text string, replaced long, loss_start long, loss_stop long")
    return out.withColumnRenamed("text", "piece")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Reads the output of :func:`format_chats` with the default template back, as one row per conversation.

    ``turns_sha256`` covers role, line break, text and line break of every turn,
    ``loss_sha256`` the texts under the loss mask without anything between.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def row() -> pa.RecordBatch:
            count, turns, loss_chars, loss, chars = state
            values = [current, count, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, values))], schema)

        done = []
        for batch in batches:
            for conv_id, piece, _, start, stop in zip(*[c.to_pylist() for c in batch.columns]):
                if state is None or conv_id != current:
                    if state:
                        done.append(row())
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_marked_turns(piece):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                loss = unescape(piece[start:stop]) if start is not None else ""
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += len(piece)
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
                done = []
        if state:
            yield row()

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names])
    kinds = ", ".join(f"{n} {'string' if n.endswith('sha256') else 'long'}" for n in names)
    return formatted.select("conv_id", "piece", "replaced", "loss_start", "loss_stop").mapInArrow(task, kinds)
