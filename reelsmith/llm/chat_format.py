r"""Write conversations as training text with a loss mask, and read them back.

A template states how a turn is marked, which role may follow which, and whose text is
learned. Its marks can also occur inside a text, so they are escaped there with a
backslash, as are backslashes themselves; reading back undoes that exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = ""


@dataclass(frozen=True)
class Template:
    """Marks around a turn, the roles that are learned, and the states of a conversation.

    A conversation's state is the role that spoke last; ``follows`` lists the roles that
    may speak next. ``START`` is the state before the first turn.
    """

    before_role: str = "### "
    after_role: str = ": "
    after_text: str = " </turn>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def marks(self) -> tuple[str, ...]:
        return self.before_role.strip(), self.after_role.strip(), self.after_text.strip()


CHAT = Template()


def escaped(text: Column, template: Template) -> Column:
    """``text`` with a backslash before each backslash and each of the template's marks."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in template.marks():
        out = F.replace(out, F.lit(mark), F.lit("\\" + mark))
    return out


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Per turn, in order within its conversation: conv_id, position, segments and in_order.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Each segment has its
    ``text`` and whether it is ``learned``; written one after another they are the training
    text. ``in_order`` tells whether the role may follow the one before. A null role or text
    is empty. Turns with equal numbers follow each other by role and text, and repeated
    rows are repeated turns.
    """
    order = ["conv_id", "turn", "role", "text"]
    clean = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    spoken = Window.partitionBy("conv_id").orderBy(*order[1:])
    placed = clean.repartition("conv_id").select(
        "conv_id", "role", "text", F.row_number().over(spoken).alias("position"),
        F.lag("role", 1, START).over(spoken).alias("state"))
    allowed = F.lit(False)
    for state, roles in template.follows.items():
        allowed = allowed | ((F.col("state") == state) & F.col("role").isin(*roles))
    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    opening = F.concat(F.lit(template.before_role), escaped(F.col("role"), template), F.lit(template.after_role))
    return placed.select(
        "conv_id", "position",
        F.array(segment(opening, F.lit(False)), segment(escaped(F.col("text"), template), F.col("role").isin(*template.learned)),
                segment(F.lit(template.after_text), F.lit(False))).alias("segments"),
        allowed.alias("in_order"))


def read_turn(written: str, template: Template = CHAT) -> tuple[str, str]:
    """Role and text of one written turn."""
    if not written.startswith(template.before_role) or not written.endswith(template.after_text):
        raise ValueError(f"not a turn of this template: {written[:80]!r}")
    inner = written[len(template.before_role):len(written) - len(template.after_text)]
    role = re.match(rf"((?:\\.|[^\\])*?){re.escape(template.after_role)}", inner, flags=re.DOTALL)
    if role is None:
        raise ValueError(f"no role in {written[:80]!r}")
    return unescaped(role[1]), unescaped(inner[role.end():])


def conversation_digests(formatted: DataFrame, template: Template = CHAT) -> DataFrame:
    """Read formatted turns back and digest each conversation.

    Columns: conv_id, n_turns, turns_sha256 (role, line end, text, line end per turn),
    loss_chars and loss_sha256 (all text under the mask, unescaped), formatted_chars, and
    valid (every role in order). Turns stream by in order, so a long conversation takes no
    more memory than a short one.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid")
        conv_id, state = None, None
        for batch in batches:
            done = []
            for own, segments, in_order in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segments", "in_order")), strict=True):
                if state is None or own != conv_id:
                    if state is not None:
                        done.append((conv_id, *_closed(state)))
                    conv_id, state = own, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                written = "".join(s["text"] for s in segments)
                role, text = read_turn(written, template)
                learned = unescaped("".join(s["text"] for s in segments if s["learned"]))
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(written)
                state[5] &= in_order
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=names)
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (conv_id, *_closed(state))], names=names)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(
        work, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean")


def _closed(state: list) -> tuple:
    return tuple(part if isinstance(part, (int, bool)) else part.hexdigest() for part in state)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format all ``turns`` as chats and return what reading them back gives."""
    return conversation_digests(format_turns(turns.withColumn("conv_id", F.col("conv_id").cast("long"))))
