"""Chat formatting that can be read back: each conversation is rendered, parsed again and escaped until it returns intact."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One turn is START role NEWLINE text END NEWLINE. Escaping puts a backslash between "<" and "|" of
# anything that looks like a control string, and one more where there are some already, so that
# taking one away restores every text.
START, END = "<|im_start|>", "<|im_end|>"
CONTROL = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)

Turn = tuple[str, str]


def escape(text: str) -> str:
    return CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """Roles stand on one line, so their line ends are escaped as well."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """The turns of a formatted conversation: role, text, and where the text starts and ends in it.

    Every character must belong to a turn, else a ValueError is raised.
    """
    turns, at = [], 0
    while at < len(formatted):
        turn = TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn starts at character {at}")
        turns.append((unescape_role(turn[1]), unescape(turn[2]), *turn.span(2)))
        at = turn.end()
    return turns


def returns_intact(turn: Turn, rendered: str) -> bool:
    """Whether the parser gets ``turn`` back and no reader of control strings sees another start or end."""
    if (rendered.count(START), rendered.count(END)) != (1, 1):
        return False
    try:
        return [(role, text) for role, text, _, _ in parse(rendered)] == [turn]
    except ValueError:
        return False


def render(turns: list[Turn]) -> str:
    """Render turns, escaping those that don't come back from the parser as they went in or hold control strings."""
    parts = []
    for role, text in turns:
        rendered = f"{START}{role}\n{text}{END}\n"
        if not returns_intact((role, text), rendered):
            rendered = f"{START}{escape_role(role)}\n{escape(text)}{END}\n"
        parts.append(rendered)
    formatted = "".join(parts)
    if [(role, text) for role, text, _, _ in parse(formatted)] != turns:
        raise ValueError("a conversation does not survive its round trip")
    return formatted


def format_conversations(turns: DataFrame, conv_id: str, turn: str, role: str, text: str, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``, the characters to learn from.

    Turns follow ``turn`` (nulls first), equal ones role and text; repeated rows are repeated turns.
    A null role or text counts as empty. Spans are [start, end) code points of the texts of
    ``learn_from``. The turns of one conversation are rendered together.
    """
    @F.pandas_udf("formatted string, loss_spans array<struct<start: long, end: long>>")
    def rendered(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for conversations in batches:
            rows = []
            for conversation in conversations:
                formatted = render([(t["role"], t["text"]) for t in conversation])
                rows.append((formatted, [{"start": start, "end": end} for who, _, start, end in parse(formatted) if who == learn_from]))
            yield pd.DataFrame(rows, columns=["formatted", "loss_spans"])

    one = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    return (turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(one)).alias("_turns"))
            .select("conv_id", rendered("_turns").alias("_r")).select("conv_id", "_r.formatted", "_r.loss_spans"))


def describe_formatted(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: number and digest of their turns, length and digest of the text to learn from."""
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def described(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            rows = []
            for text, learned in zip(texts, spans):
                turns = parse(text)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in learned)
                said = "".join(f"{role}\n{content}\n" for role, content, _, _ in turns)
                rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", described("formatted", "loss_spans").alias("_d")).select("conv_id", "_d.*")
