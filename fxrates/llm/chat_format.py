"""Formatting conversations for training, with any template treated as a black box.

A template is a function from a list of (role, text) turns to one string.  It
is called on every prefix of a conversation.  What a prefix adds to the output
of the one before is the span of its last turn, so no knowledge of the
template's markers is needed to build a loss mask.  If an output does not
begin with the one before it, the template rewrites history and no span can be
trusted; such conversations are marked.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: Stands for a turn's text to find where a template puts it; from a private-use area.
_PROBE = ""

FORMATTED = (
    "conv_id long, n_turns long, formatted string, rewrites_history boolean,"
    " spans array<struct<role:string,start:long,end:long,text_start:long,text_end:long>>"
)


@lru_cache(maxsize=4096)
def escape(text: str) -> str:
    r"""Put a backslash into everything that looks like the start of a control string: ``<|`` becomes ``<\|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def turn_markers(turns: list[Turn]) -> str:
    """Template that opens each turn with its role and closes it with an end marker."""
    return "".join([f"<|im_start|>{_role(role)}\n{escape(text)}<|im_end|>\n" for role, text in turns])


def _role(role: str) -> str:
    """A role on one line: a backslash and a line break are written as two characters."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n")) if "\\" in role or "\n" in role else escape(role)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``turn_markers`` wrote."""
    found = re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted, re.DOTALL)
    unbroken = lambda r: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(r)) if "\\" in r else r
    return [(unbroken(role), unescape(text)) for role, text in found]


def render(turns: list[Turn], template: Template) -> tuple[str, list[dict], bool]:
    """Output for all turns, the span of each turn and of its text, and whether history was rewritten."""
    before, spans = template([]) if turns else "", []
    for k in range(1, len(turns) + 1):
        role, text = turns[k - 1]
        now = template(turns[:k])
        probed = template([*turns[: k - 1], (role, _PROBE)])
        at = probed.find(_PROBE, len(before))
        if not now.startswith(before) or at < 0:
            return template(turns), [], True
        end = at + len(now) - len(probed) + len(_PROBE)
        spans.append({"role": role, "start": len(before), "end": len(now), "text_start": at, "text_end": end})
        before = now
    return before, spans, False


def format_conversations(table: DataFrame, template: Template = turn_markers) -> DataFrame:
    """One row per conversation of ``table`` (conv_id, turn, role, text); see FORMATTED for the columns.

    Turns are ordered by ``turn`` (null first), then role and text, and repeated
    rows are turns of their own.  A null role or text is empty.  ``spans`` is
    empty if the template rewrites history.  Rows are streamed in order, so a
    task holds one conversation at a time.
    """

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def row(conv_id: int, turns: list[Turn]) -> tuple:
            text, spans, rewritten = render(turns, template)
            return conv_id, len(turns), text, rewritten, spans

        names = ["conv_id", "n_turns", "formatted", "rewrites_history", "spans"]
        at, turns = None, []
        for rows in batches:
            ready = []
            for conv_id, role, text in zip(rows["conv_id"], rows["role"], rows["text"], strict=True):
                if conv_id != at:
                    if turns:
                        ready.append(row(at, turns))
                    at, turns = conv_id, []
                turns.append((role, text))
            if ready:
                yield pd.DataFrame(ready, columns=names)
        if turns:
            yield pd.DataFrame([row(at, turns)], columns=names)

    rows = table.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    placed = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return placed.select("conv_id", "role", "text").mapInPandas(formatted, FORMATTED)


def digests(formatted: Column, spans: Column, learned_role: str = "assistant") -> Column:
    """struct<turns_sha256, loss_chars, loss_sha256> of what can be read back from a formatted conversation.

    The first digest is over each turn's role and text, each followed by a line
    break; the others cover the text under the loss mask of ``learned_role``.
    """

    @F.pandas_udf("turns_sha256 string, loss_chars long, loss_sha256 string")
    def digested(outputs: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for output, spans in zip(outputs, found, strict=True):
            turns = "".join([f"{role}\n{text}\n" for role, text in read_turns(output)])
            loss = "".join(
                [unescape(output[s["text_start"] : s["text_end"]]) for s in spans if s["role"] == learned_role]
            )
            hexes = [hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (turns, loss)]
            rows.append((hexes[0], len(loss), hexes[1]))
        return pd.DataFrame(rows, columns=["turns_sha256", "loss_chars", "loss_sha256"])

    return digested(formatted, spans)


def conversation_digests(table: DataFrame) -> DataFrame:
    """Digests of every conversation of ``table``, read back from its formatted text."""
    found = format_conversations(table).withColumn("d", digests(F.col("formatted"), F.col("spans")))
    return found.select(
        "conv_id", "n_turns", "d.*", F.length("formatted").cast("long").alias("formatted_chars"), "rewrites_history"
    )
