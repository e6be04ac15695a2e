"""Chat formatting with a finite-state machine over roles.

A template states the control strings, which role may follow which, and which
roles are learned from. Each conversation becomes one string, with a loss flag
for each of its segments. Control strings inside texts are escaped, so a text
cannot open or close a turn, and ``read_chats`` gives back exactly what went in.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings all begin with ``<|``. ``follows`` maps a role, or
    ``start``, to the roles that may come next; ``ends`` has the roles that may
    come last."""

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)


CHAT = ChatTemplate()


def escaped(text: Column) -> Column:
    """``text`` without ``<|``: a backslash is doubled, and ``<|`` gets one inside."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def role_order(turns: Column, template: ChatTemplate = CHAT) -> Column:
    """Run the machine over the roles of ``turns``; true if every step is allowed
    and the last role may end a conversation."""
    steps = F.array(*[F.lit(f"{a}>{b}") for a, following in template.follows.items() for b in following])
    state = F.aggregate(turns, F.lit("start"), lambda at, turn: F.when(
        F.array_contains(steps, F.concat(at, F.lit(">"), turn["role"])), turn["role"]).otherwise("invalid"))
    return state.isin(*template.ends)


def format_chats(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One row for each ``conv_id`` of ``turns(conv_id, turn, role, text)``:
    ``segments`` (``text`` and ``loss``, true where the model learns),
    ``formatted``, all of their text in one string, and ``valid``, whether the
    roles come in an allowed order.

    Turns are sorted by ``turn``, null last, ties by role and text. A null role
    or text is empty. Conversations in an invalid order are formatted as well."""
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column | bool) -> Column:
        return F.struct(text.alias("text"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.start), escaped(t["role"]), F.lit(template.separator)), False),
        segment(escaped(t["text"]), t["role"].isin(*template.learned)),
        segment(F.lit(template.end), False))))
    return (chats.select("conv_id", segments.alias("segments"), role_order(F.col("turns"), template).alias("valid"))
            .select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "valid"))


def read_chats(formatted: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns in a formatted conversation: an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, rf"\Q{template.end}\E"), lambda t: t != "")
    parts = F.transform(turns, lambda t: F.split(F.substring(t, F.lit(len(template.start) + 1), F.length(t)),
                                                 rf"\Q{template.separator}\E", 2))
    return F.transform(parts, lambda p: F.struct(unescaped(p[0]).alias("role"), unescaped(p[1]).alias("text")))


def chat_digests(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Format conversations, read them back, and return for each its number of
    turns, digests of all turns and of the text that is learned from, and the
    lengths in characters."""
    chats = format_chats(turns, template).withColumn("read", read_chats(F.col("formatted"), template))
    every = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    return chats.withColumn("learned", learned).select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
