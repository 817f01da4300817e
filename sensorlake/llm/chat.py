"""Formatting chats as training text, with the parts that count towards the loss marked.

A template declares the strings that open and close each role's turn. A finite-state machine
over roles checks the order of turns. Characters that could form one of the template's
strings inside a text are escaped reversibly, so that no text can forge a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Opening and closing string of each role's turn, the roles whose texts count, and who may follow whom.

    ``marks`` are the first characters of all control strings. Inside texts each one is written
    as ``escape`` and its number, and ``escape`` itself as ``escape`` and the number of marks.
    """

    opens: dict[str, str] = field(default_factory=lambda: {"system": "<s>[SYS] ", "user": "<s>[INST] ", "assistant": "<s>[ANS] "})
    other: str = "<s>[ROLE {role}] "
    close: str = " </s>"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}), "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})
    marks: str = "<["
    escape: str = "\\"

    def escaped(self, text: str) -> str:
        """``text`` without any control string."""
        text = text.replace(self.escape, self.escape + str(len(self.marks)))
        for i, mark in enumerate(self.marks):
            text = text.replace(mark, self.escape + str(i))
        return text

    def unescaped(self, text: str) -> str:
        """What ``escaped`` was given."""
        for i, mark in enumerate(self.marks):
            text = text.replace(self.escape + str(i), mark)
        return text.replace(self.escape + str(len(self.marks)), self.escape)

    def opening(self, role: str) -> str:
        """The string that opens a turn of ``role``."""
        return self.opens.get(role) or self.other.replace("{role}", self.escaped(role))

    def role_of(self, opening: str) -> str:
        """The role whose turn ``opening`` opens."""
        for role, text in self.opens.items():
            if text == opening:
                return role
        before, after = self.other.split("{role}")
        return self.unescaped(opening[len(before):len(opening) - len(after)])


SEGMENTS = "conv_id long, segment long, text string, loss boolean, valid boolean"


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """(conv_id, segment, text, loss, valid): the formatted text of every conversation, in segments.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn, then role and text,
    null first, and repeated rows are turns of their own. A turn gives three segments: its opening, its escaped text and
    its closing. ``loss`` is set on the texts of the template's learned roles alone. ``valid``
    says if the order of roles up to this turn is allowed. Every conversation is formatted,
    valid or not. Null texts are empty, a null role is an empty name, and null conv_ids form one conversation.

    Rows stay sorted by conversation and segment in each partition, and a conversation is
    read turn by turn, never gathered, so its length costs no memory.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, last, valid, n = object(), "", True, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                out = []
                for row in batch.slice(at, 1024).to_pylist():
                    if row["conv_id"] != conv:
                        conv, last, valid, n = row["conv_id"], "", True, 0
                    role = row["role"] or ""
                    valid = valid and role in template.follows.get(last, ())
                    last = role
                    for text, loss in ((template.opening(role), False), (template.escaped(row["text"] or ""), role in template.learned), (template.close, False)):
                        out.append((conv, n, text, loss, valid))
                        n += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()))],
                                                 ["conv_id", "segment", "text", "loss", "valid"])

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, SEGMENTS)


DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean"


def read_back(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation of ``format_chats``'s result, read back from the formatted text.

    ``turns_sha256`` is the digest of role, line feed, text and line feed of every turn,
    ``loss_sha256`` that of all text under the loss mask; both are of the original texts.
    Segments must be as ``format_chats`` returned them, sorted within partitions.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        conv, state = object(), None

        def close() -> None:
            if state:
                done.append((conv, state["turns"], state["all"].hexdigest(), state["loss_chars"], state["loss"].hexdigest(), state["chars"], state["valid"]))

        def flush() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
            names = [x.split()[0] for x in DIGEST.split(", ")]
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), kinds)], names)
            done.clear()
            return batch

        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                for row in batch.slice(at, 1024).to_pylist():
                    if row["conv_id"] != conv:
                        close()
                        conv = row["conv_id"]
                        state = {"turns": 0, "all": hashlib.sha256(), "loss_chars": 0, "loss": hashlib.sha256(), "chars": 0, "valid": True, "in": False}
                    text = row["text"]
                    state["chars"] += len(text)
                    if text == template.close:
                        state["in"] = False
                    elif not state["in"]:
                        state["in"], state["turns"], state["valid"] = True, state["turns"] + 1, row["valid"]
                        state["all"].update(f"{template.role_of(text)}\n".encode("utf-8", "surrogatepass"))
                    else:
                        text = template.unescaped(text)
                        state["all"].update(f"{text}\n".encode("utf-8", "surrogatepass"))
                        if row["loss"]:
                            state["loss_chars"] += len(text)
                            state["loss"].update(text.encode("utf-8", "surrogatepass"))
                if done:
                    yield flush()
        close()
        if done:
            yield flush()

    return segments.mapInArrow(run, DIGEST)
