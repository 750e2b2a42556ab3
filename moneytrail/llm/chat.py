r"""Chat formatting with a grammar round trip.

A conversation is rendered turn by turn as

    <|im_start|>ROLE newline TEXT <|im_end|> newline

and each rendered turn is parsed again by a deterministic parser.  If the
recovered turn differs from its source, the content that conflicts with the
grammar is escaped and the turn is rendered again, until both are identical.
Escaping puts one more backslash between `<` and `|` (`<|` becomes `<\|`, and
`<\|` becomes `<\\|`); a line break in a role becomes `<n|`.  The parser takes
both back, so nothing is lost.

Turns render on their own and meet only when a conversation is put together.
Null texts and roles are read as empty.  Turns come in order of `turn`, nulls
first, ties by content; repeated rows stay.  Other columns play no part.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Roles whose texts a model learns to write.
LEARNED_ROLES = ("assistant",)
PARSED = "struct<turns: array<struct<role: string, text: string>>, learned: array<string>>"
SPANS = "array<struct<start: bigint, end: bigint>>"

_CONTROL = re.compile(f"({re.escape(START)}|{re.escape(END)})")
_ESCAPED = re.compile(r"<(\\*)(n?)\|")


class Turn(NamedTuple):
    """One parsed turn; its text stands, still escaped, at start to end of the rendered conversation."""

    role: str
    text: str
    start: int
    end: int


def escape(content: str) -> str:
    return _ESCAPED.sub(r"<\\\1\2|", content)


def unescape(content: str) -> str:
    return _ESCAPED.sub(lambda m: f"<{m[1][1:]}{m[2]}|" if m[1] else "\n" if m[2] else m[0], content)


def parse(rendered: str) -> list[Turn] | None:
    """Turns of a rendered conversation; None if it breaks the grammar."""
    pieces, turns, at = _CONTROL.split(rendered), [], 0
    if len(pieces) % 4 != 1 or pieces[0]:
        return None
    for opened, body, closed, gap in zip(pieces[1::4], pieces[2::4], pieces[3::4], pieces[4::4], strict=True):
        role, line_break, text = body.partition("\n")
        if (opened, line_break, closed, gap) != (START, "\n", END, "\n"):
            return None
        start = at + len(START) + len(role) + 1
        at = start + len(text) + len(END) + 1
        turns.append(Turn(unescape(role), unescape(text), start, start + len(text)))
    return turns


def render_turn(role: str | None, text: str | None) -> str:
    """One turn, with as little escaped as the round trip allows."""
    role, text = role or "", text or ""
    for shown_role, shown_text in ((role, text), (role, escape(text)), (escape(role).replace("\n", "<n|"), escape(text))):
        rendered = f"{START}{shown_role}\n{shown_text}{END}\n"
        if (back := parse(rendered)) is not None and [t[:2] for t in back] == [(role, text)]:
            return rendered
    raise ValueError("a turn does not survive the round trip")


def _render(roles: pd.Series, texts: pd.Series) -> pd.Series:
    return pd.Series([render_turn(r, t) for r, t in zip(roles, texts, strict=True)], dtype=object)


def _learned_spans(conversations: pd.Series) -> pd.Series:
    return conversations.map(lambda c: [{"start": t.start, "end": t.end} for t in parse(c) if t.role in LEARNED_ROLES])


def _read_back(conversations: pd.Series, spans: pd.Series) -> pd.DataFrame:
    turns = conversations.map(lambda c: [{"role": t.role, "text": t.text} for t in parse(c)])
    learned = [[unescape(c[s["start"] : s["end"]]) for s in own] for c, own in zip(conversations, spans, strict=True)]
    return pd.DataFrame({"turns": turns, "learned": learned})


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id: `formatted`, and `learned`, the character spans that count for the training loss."""
    render, learned_spans = F.pandas_udf(_render, "string"), F.pandas_udf(_learned_spans, SPANS)
    rendered = turns.select("conv_id", F.struct("turn", render("role", "text").alias("formatted")).alias("part"))
    parts = F.array_sort(F.collect_list("part"))["formatted"]
    whole = rendered.groupBy("conv_id").agg(F.array_join(parts, "").alias("formatted"))
    return whole.withColumn("learned", learned_spans("formatted"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Add what a reader recovers from `formatted`: `turns` (role, text) and `learned_texts`, those under the loss mask."""
    back = formatted.withColumn("_back", F.pandas_udf(_read_back, PARSED)("formatted", "learned"))
    return back.withColumns({"turns": F.col("_back.turns"), "learned_texts": F.col("_back.learned")}).drop("_back")
