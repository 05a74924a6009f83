"""Chat templates applied to conversations, with the span of every turn.

The template is a black box that renders a list of turns as text. Successive
prefixes of a conversation are rendered and compared: what a turn adds to the
output of the turns before it is that turn's span. A second rendering with a
marker in place of the turn's text shows where inside the span the text lies,
so the loss mask never covers a role name or control string. A template that
changes earlier output when a turn is added is detected at that turn.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundledger.llm.corpus import map_with_ids

#: A conversation's turns are (role, text) pairs.
Template = Callable[[list[tuple[str, str]]], str]

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that steer a model; texts and roles may hold them only in escaped form.
CONTROL_STRINGS = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
_CONTROL = re.compile("|".join(map(re.escape, ("\\", *CONTROL_STRINGS))))
_MARKER = "marker"
#: Templates with ``independent_turns`` render longer conversations in stretches of so many turns.
STRETCH = 256

SPANS_SCHEMA = (
    "conv_id long, position long, role string, output string, start long, "
    "text_start long, text_end long, in_loss boolean, rewrites_history boolean"
)
DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """Put a backslash inside control strings and double every other one."""
    return _CONTROL.sub(lambda match: match[0][0] + "\\" + match[0][1:], text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\\\|\\", lambda match: match[0][1:], text)


def turn_template(turns: list[tuple[str, str]]) -> str:
    """Each turn as its role and text between control strings."""
    return "".join(f"{TURN}{escape(role)}{TEXT}{escape(text)}{END}" for role, text in turns)


turn_template.independent_turns = True


def read_turns(output: str) -> list[tuple[str, str]]:
    """The turns that ``turn_template`` rendered."""
    parts = (part.partition(TEXT) for part in output.replace(TURN, "").split(END)[:-1])
    return [(unescape(role), unescape(text)) for role, _, text in parts]


@dataclass
class Span:
    """What one turn added: the new output, and where in it the turn's text lies.

    ``withdrawn`` counts the characters of earlier output that the turn changed.
    """

    role: str
    output: str
    text_start: int
    text_end: int
    withdrawn: int = 0


def locate_spans(turns: Iterable[tuple[str, str]], template: Template) -> Iterator[Span]:
    """Spans of the turns of one conversation, one at a time.

    The outputs in order are the formatted conversation. If a turn makes the
    template change earlier output, its span begins where the outputs part,
    ``withdrawn`` is set and no text is located.

    Every turn is rendered after all turns before it, which takes time that
    grows with the square of their number. A template whose attribute
    ``independent_turns`` is true declares that it renders each turn alike
    whatever stands before it; only then are early turns left out.
    """
    independent = getattr(template, "independent_turns", False)
    seen: list[tuple[str, str]] = []
    before = ""
    for turn in turns:
        if independent and len(seen) > STRETCH:
            seen = [seen[0], seen[-1]]
            before = template(seen)
        after = template([*seen, turn])
        marked = template([*seen, (turn[0], _MARKER)])
        seen.append(turn)
        if not after.startswith(before):
            common = len(os.path.commonprefix([before, after]))
            yield Span(turn[0], after[common:], 0, 0, len(before) - common)
        else:
            start = marked.find(_MARKER, len(before))
            end = len(after) - (len(marked) - start - len(_MARKER)) if start >= 0 else start
            located = 0 <= start <= end and marked[:start] == after[:start]
            span = (start - len(before), end - len(before)) if located else (0, 0)
            yield Span(turn[0], after[len(before) :], *span)
        before = after


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int | None, Iterator[tuple[str, str]]]]:
    """Conversations from rows that lie together in turn order; one row is held at a time."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
                yield None if pd.isna(conv_id) else int(conv_id), role or "", text or ""

    for conv_id, turns in groupby(rows(), key=lambda row: row[0]):
        yield conv_id, ((role, text) for _, role, text in turns)


def _batches(rows: Iterator[tuple], schema: str, size: int = 2_000) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in schema.split(", ")]

    def frame() -> pd.DataFrame:
        columns = dict(zip(names, zip(*held, strict=True), strict=True))
        return pd.DataFrame(columns | {"conv_id": pd.array(columns["conv_id"], dtype="Int64")})

    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield frame()
            held = []
    if held:
        yield frame()


def format_conversations(
    conversations: DataFrame, template: Template = turn_template, loss_roles: tuple[str, ...] = ("assistant",)
) -> DataFrame:
    """One row per turn of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``; others are ignored).

    ``output`` is what the turn adds to its conversation, which begins at
    ``start``; ``text_start`` and ``text_end`` bound the turn's text within
    ``output``, and ``in_loss`` tells whether a model learns to write it.
    Turns are ordered by ``turn``, missing numbers first and ties by role and
    text. Null roles and texts are empty, rows without ``conv_id`` form one
    conversation, repeated rows are turns of their own, and an empty table
    gives an empty result. The rows of a conversation stay together in order.
    """

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for conv_id, turns in _conversations(batches):
                start = 0
                for position, span in enumerate(locate_spans(turns, template)):
                    start -= span.withdrawn
                    rewrites = span.withdrawn > 0
                    learnt = span.role in loss_roles and not rewrites
                    yield conv_id, position, span.role, span.output, start, span.text_start, span.text_end, learnt, rewrites
                    start += len(span.output)

        return _batches(rows(), SPANS_SCHEMA)

    columns = [F.col("conv_id").cast("long"), "turn", "role", "text"]
    ordered = conversations.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return map_with_ids(ordered, spans, SPANS_SCHEMA, "conv_id")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation, read back from a result of ``format_conversations``.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn
    as ``turn_template`` wrote them; ``loss_sha256`` and ``loss_chars`` cover
    the unescaped text under the loss mask; ``formatted_chars`` counts the
    output. The rows must still be together and in order, as they come.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            current, state = object(), None
            for batch in batches:
                columns = [batch[name] for name in ("position", "output", "text_start", "text_end", "in_loss")]
                for conv_id, position, output, first, last, in_loss in zip(batch["conv_id"], *columns, strict=True):
                    if position == 0:
                        if state:
                            yield current, *result(state)
                        current, state = (None if pd.isna(conv_id) else int(conv_id)), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                    for role, text in read_turns(output):
                        state[0] += 1
                        state[1].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                    if in_loss:
                        learnt = unescape(output[first:last])
                        state[2] += len(learnt)
                        state[3].update(learnt.encode("utf-8", "surrogatepass"))
                    state[4] += len(output)
            if state:
                yield current, *result(state)

        def result(state: list) -> tuple:
            return state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

        return _batches(rows(), DIGEST_SCHEMA)

    return map_with_ids(formatted, digest, DIGEST_SCHEMA, "conv_id")
