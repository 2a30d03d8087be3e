"""Chat formatting: conversations to training text, with the parts to learn from marked.

A template states, for each role, the strings around its turns and whether the
model learns from them, and which role may follow which. Formatting walks the
turns of a conversation in order as a finite-state machine and emits segments,
each with its loss flag. Control strings inside a turn's own text are escaped,
so nobody can write a turn that looks like another one, and the formatted text
can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class Marks:
    """What stands around a turn, and whether the model learns its text."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Marks for each role, and the roles that may follow each ("" stands for the start).

    Turns of any other role get ``named`` marks with the role's name between
    ``opening`` and ``naming``.
    """

    roles: Mapping[str, Marks] = field(default_factory=lambda: {
        "system": Marks("<<SYS>>", "<</SYS>>"),
        "user": Marks("[INST]", "[/INST]"),
        "assistant": Marks("<s>", "</s>", loss=True),
    })
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)
    named: Marks = Marks("[ROLE]", "[/ROLE]")
    naming: str = "[SAYS]"

    def __post_init__(self) -> None:
        strings = self.control_strings()
        for a in strings:
            if len(a) < 2 or ESCAPE in a or any(a != b and a in b for b in strings) or any(
                    b.startswith(a[k:]) for k in range(1, len(a)) for b in strings):
                raise ValueError(f"control string {a!r} is too short, has a backslash or overlaps another")
        if len(strings) != 2 * len(self.roles) + 3:
            raise ValueError("control strings repeat")

    def control_strings(self) -> list[str]:
        marks = [*self.roles.values(), self.named]
        return sorted({self.naming, *(m.opening for m in marks), *(m.closing for m in marks)})


INSTRUCT_TEMPLATE = ChatTemplate()


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double each backslash, and put one behind the first character of each control string."""
    starts = "|".join(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in template.control_strings())
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), starts, r"$0\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _lookup(role: Column, values: Mapping[str, object], default: Column) -> Column:
    out = default
    for name, value in values.items():
        out = F.when(role == name, F.lit(value)).otherwise(out)
    return out


def format_chats(turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE) -> DataFrame:
    """One training text for each conversation in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, ``formatted``, its ``segments`` (text and loss flag, in
    order), ``in_order`` (the roles follow each other as the template allows,
    to an allowed end) and ``first_misplaced`` (place of the first turn that
    does not, from 0, else null). Conversations out of order are formatted
    all the same. Turns come by number, null last, then role and text; repeated
    rows stay. A null role or text is empty. A conversation becomes one row, so
    its texts have to fit one.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    named = F.concat(F.lit(template.named.opening), escape(role, template), F.lit(template.naming))
    part = lambda at, default: _lookup(role, {k: getattr(m, at) for k, m in template.roles.items()}, default)
    rows = turns.select("conv_id", F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", role.alias("role"), escape(text, template).alias("body"),
        part("opening", named).alias("opening"), part("closing", F.lit(template.named.closing)).alias("closing"),
        part("loss", F.lit(template.named.loss)).alias("loss")).alias("turn"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    moves = F.create_map(*(F.lit(x) for a, after in template.follows.items() for b in after for x in (f"{a}>{b}", True)))

    def step(state: Column, turn: Column) -> Column:
        fits = F.coalesce(F.try_element_at(moves, F.concat(state["role"], F.lit(">"), turn["role"])), F.lit(False))
        return F.struct(turn["role"].alias("role"), (state["n"] + 1).alias("n"),
                        F.when(state["wrong"].isNull() & ~fits, state["n"]).otherwise(state["wrong"]).alias("wrong"))

    start = F.struct(F.lit("").alias("role"), F.lit(0).alias("n"), F.lit(None).cast("int").alias("wrong"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(t["opening"], F.lit(False)), segment(t["body"], t["loss"]), segment(t["closing"], F.lit(False)))))
    walked = chats.select("conv_id", segments.alias("segments"), F.aggregate("turns", start, step).alias("walk"))
    return walked.select(
        "conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments",
        (F.col("walk.wrong").isNull() & F.col("walk.role").isin(*template.last)).alias("in_order"),
        F.col("walk.wrong").alias("first_misplaced"))


def read_turns(formatted: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """The turns (role, text) that a formatted text was made of, as an array."""
    quoted = lambda strings: "|".join(re.escape(s) for s in strings)
    other = f"{re.escape(template.named.opening)}.*?{re.escape(template.naming)}"
    openings = quoted(m.opening for m in template.roles.values())
    closings = quoted([*(m.closing for m in template.roles.values()), template.named.closing])
    pattern = F.lit(f"(?s)({openings}|{other})(.*?)({closings})")
    before, after = len(template.named.opening), len(template.naming)

    def role(opening: Column) -> Column:
        name = F.substring(opening, F.lit(before + 1), F.length(opening) - before - after)
        return _lookup(opening, {m.opening: k for k, m in template.roles.items()}, unescape(name))

    return F.transform(
        F.arrays_zip(F.regexp_extract_all(formatted, pattern, F.lit(1)).alias("opening"),
                     F.regexp_extract_all(formatted, pattern, F.lit(2)).alias("body")),
        lambda t: F.struct(role(t["opening"]).alias("role"), unescape(t["body"]).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE) -> DataFrame:
    """Format all conversations and check them: counts and hashes of what the output says."""
    back = format_chats(turns, template).select(
        "conv_id", read_turns("formatted", template).alias("turns"), learned_text(F.col("segments")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"), "in_order", "first_misplaced")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars", "in_order", "first_misplaced")
