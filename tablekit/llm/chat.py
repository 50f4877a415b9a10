"""Format conversations for training and mark the text that carries loss.

A template declares the control strings, which role may follow which, and whose
text is learned. A finite-state machine over the roles checks the order of the
turns while it writes them as segments, each with a loss flag. Control strings
inside roles and texts are escaped, so the output can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.custom import ship_library

SEGMENT_SCHEMA = "conversation string, text string, loss boolean, fault string"
DIGEST_SCHEMA = (
    "conversation string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, first_fault string"
)


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, who may speak next, and whose text carries loss.

    ``start`` and ``end`` must begin with "<|", which escaping keeps out of texts.
    The state of the machine is the role of the turn before, "" at the beginning.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    learned: tuple[str, ...] = ("assistant",)


def escape(text: str) -> str:
    r"""Put one more backslash between "<" and "|", after any that are there."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def segments(template: ChatTemplate, state: str, role: str, text: str) -> Iterator[tuple[str, bool, str | None]]:
    """(text, loss, fault) for each part of a turn; the fault says why the turn is out of order."""
    fault = None if role in template.follows.get(state, ()) else f"{role or 'no role'} after {state or 'start'}"
    # A line break ends the role, so those in a role are written as "\n", and backslashes twice.
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    yield f"{template.start}{name}\n", False, fault
    yield escape(text), role in template.learned, None
    yield f"{template.end}\n", False, None


def parse_turn(template: ChatTemplate, written: str) -> tuple[str, str]:
    """Role and text of a written turn."""
    name, _, rest = written.removeprefix(template.start).partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
    return role, unescape(rest.removesuffix(f"{template.end}\n"))


def format_conversations(
    turns: DataFrame, template: ChatTemplate, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Segments (conversation string, text, loss, fault) of all conversations.

    The rows of a conversation follow each other in the order of ``turn``; equal
    turns are ordered by role and text, and repeated rows are turns of their own.
    Null roles and texts count as empty. Turns out of order are written like
    others, with the fault in their first segment. An empty table gives an empty result.
    Conversations pass through a task as a stream, so none has to fit in memory.
    """
    ship_library()
    rows = turns.select(
        F.col(key).cast("string").alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = object(), ""
        for batch in batches:
            out = []
            for conversation, name, said in zip(batch["conversation"], batch["role"], batch["text"], strict=True):
                if conversation != current:
                    current, state = conversation, ""
                out.extend((conversation, *part) for part in segments(template, state, name, said))
                state = name
            yield pd.DataFrame(out, columns=["conversation", "text", "loss", "fault"])

    return ordered.select("conversation", "role", "text").mapInPandas(run, SEGMENT_SCHEMA)


class Digest:
    """Counts and hashes of one conversation, read back segment by segment."""

    def __init__(self, template: ChatTemplate):
        self.template = template
        self.turns, self.formatted_chars, self.loss_chars = 0, 0, 0
        self.turn_hash, self.loss_hash = hashlib.sha256(), hashlib.sha256()
        self.open: list[str] = []
        self.fault: str | None = None

    def add(self, text: str, loss: bool, fault: str | None) -> None:
        self.formatted_chars += len(text)
        self.fault = self.fault or fault
        if loss:
            learned = unescape(text)
            self.loss_chars += len(learned)
            self.loss_hash.update(learned.encode())
        self.open.append(text)
        if text.startswith(self.template.end):
            role, said = parse_turn(self.template, "".join(self.open))
            self.turn_hash.update(f"{role}\n{said}\n".encode())
            self.turns += 1
            self.open = []

    def row(self) -> tuple:
        return (
            self.turns, self.turn_hash.hexdigest(), self.loss_chars, self.loss_hash.hexdigest(), self.formatted_chars, self.fault,
        )


def digest_conversations(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Read the output of :func:`format_conversations` back: one row per conversation.

    ``turns_sha256`` covers role, line break, text, line break of each turn, and
    ``loss_sha256`` the unescaped text of all segments that carry loss.
    """
    ship_library()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in DIGEST_SCHEMA.split(", ")]
        current, digest = None, None
        for batch in batches:
            done = []
            for conversation, *segment in batch[["conversation", "text", "loss", "fault"]].itertuples(index=False):
                if digest is None or conversation != current:
                    if digest:
                        done.append((current, *digest.row()))
                    current, digest = conversation, Digest(template)
                digest.add(*segment)
            yield pd.DataFrame(done, columns=names)
        if digest:
            yield pd.DataFrame([(current, *digest.row())], columns=names)

    return formatted.mapInPandas(run, DIGEST_SCHEMA)


def chat_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format a table of (conv_id, turn, role, text) and return what reads back, per conversation."""
    template = template or ChatTemplate()
    digests = digest_conversations(format_conversations(turns, template), template)
    kind = turns.schema["conv_id"].dataType
    return digests.withColumn("conversation", F.col("conversation").cast(kind)).withColumnRenamed("conversation", "conv_id")
