"""Chat formatting at token level, with a mask of the tokens to learn from.

Roles and texts are encoded apart, and reserved ids above the vocabulary mark
where turns begin, where their text begins and where they end. No text can
therefore turn into a mark. For readers of the decoded form, control strings
inside a text are also escaped, in a way that can be undone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import map_batches
from tallyhouse.llm.tokens import encoder, vocabulary_path

#: How each reserved id reads when decoded; the ids follow the vocabulary in this order.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARKS = (TURN, TEXT, END)
LEARNT_ROLE = "assistant"

#: Control strings of common templates, split after their first character, where the escape goes.
_CONTROL = re.compile(r"([<\[])(\\*)(\|[A-Za-z_]+\|>|/?s>|/?INST\]|<SYS>>|</SYS>>)")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\|[A-Za-z_]+\|>|/?s>|/?INST\]|<SYS>>|</SYS>>)")


def escape(text: str) -> str:
    r"""``text`` with a backslash inside every control string: ``</s>`` becomes ``<\/s>``."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2\3", text)


def format_conversations(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``ids`` and ``learn``, 1 for the tokens to learn from.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by ``turn``, null first, then by role and text.
    Repeated rows are turns of their own. A null role or text is empty. Only
    the text of assistant turns is learnt from, not the marks around it.
    """
    path = vocabulary_path(vocabulary)
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        tokens = encoder(path)
        start, text, end = (np.array([tokens.size + i], "<u4") for i in range(len(MARKS)))
        for conv_id, conversation in zip(batch.column(0), batch.column(1), strict=True):
            parts: list[np.ndarray] = []
            steps: list[tuple[int, int]] = []
            at = 0
            for t in conversation.as_py():
                head = [start, tokens.encode(escape(t["role"])), text]
                body = tokens.encode(escape(t["text"]))
                first = at + sum(map(len, head))
                if t["role"] == LEARNT_ROLE:
                    steps += [(first, 1), (first + len(body), -1)]
                parts += [*head, body, end]
                at = first + len(body) + 1
            change = np.zeros(at + 1, np.int8)
            for place, step in steps:
                change[place] += step
            yield {
                "conv_id": [conv_id.as_py()],
                "ids": [np.concatenate(parts).astype(np.int32)],
                "learn": [np.cumsum(change[:-1], dtype=np.int8)],
            }

    return map_batches(grouped, rows, "conv_id bigint, ids array<int>, learn array<tinyint>")


def read_conversations(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """What ``format_conversations`` wrote, read back from its ids and mask.

    Returns ``conv_id``, ``turns`` (role and text of each), ``learnt`` (the
    text under the mask) and ``rendered`` (the decoded form with its marks).
    """
    path = vocabulary_path(vocabulary)

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        tokens = encoder(path)
        for conv_id, ids, learn in zip(*batch.columns, strict=True):
            ids, mask = ids.values.to_numpy(), learn.values.to_numpy().astype(bool)
            marks = np.flatnonzero(ids >= tokens.size)
            pieces = [tokens.decode(p[1:]) for p in np.split(ids, marks)[1:]]
            kinds = [MARKS[i - tokens.size] for i in ids[marks]]
            turns, role = [], ""
            for kind, piece in zip(kinds, pieces, strict=True):
                if kind == TURN:
                    role = unescape(piece)
                elif kind == TEXT:
                    turns.append({"role": role, "text": unescape(piece)})
            edges = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]])))
            learnt = [unescape(tokens.decode(ids[a:b])) for a, b in edges.reshape(-1, 2)]
            yield {
                "conv_id": [conv_id.as_py()],
                "turns": [turns],
                "learnt": ["".join(learnt)],
                "rendered": ["".join(k + p for k, p in zip(kinds, pieces, strict=True))],
            }

    schema = "conv_id bigint, turns array<struct<role:string,text:string>>, learnt string, rendered string"
    return map_batches(formatted, rows, schema)


def conversation_digests(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Lengths and digests of every conversation, computed from its formatted form."""
    read = read_conversations(format_conversations(turns, vocabulary), vocabulary)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("rendered").cast("bigint").alias("formatted_chars"),
    )
