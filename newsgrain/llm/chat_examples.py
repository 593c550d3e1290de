"""Chat conversations as training examples, one for each assistant turn.

Every example holds the conversation up to one assistant reply, and only that reply is
trainable: loss_start and loss_end mark it in the text. Turns are framed by control
strings. Where a turn's own text spells one, a backslash is added inside it, which the
reader takes out again, so texts can neither forge a turn nor change on the way.
Plain DataFrame functions throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END, LINE_IN_ROLE = "<|im_start|>", "<|im_end|>", "<|nl|>"
REPLY_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Put one more backslash into every `<|`, `<\\|`, `<\\\\|` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """Undo `escaped`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _opening(turn: Column) -> Column:
    role = F.replace(escaped(turn["role"]), F.lit("\n"), F.lit(LINE_IN_ROLE))
    return F.concat(F.lit(TURN_START), role, F.lit("\n"))


def _framed(turn: Column) -> Column:
    return F.concat(_opening(turn), escaped(turn["text"]), F.lit(f"{TURN_END}\n"))


def reply_examples(conversations: DataFrame) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_end): one row for each assistant turn.

    conversations: (conv_id, turn, role, text), one row for each turn; other columns
    are ignored. text is the conversation up to and with that turn; the characters
    [loss_start, loss_end) are the reply. Turns after the last reply, or a
    conversation without one, make a last example with nothing to train on, so every
    turn is kept. A null role or text is empty; turns of equal number go by role and
    text; a null number comes last; rows without conv_id form one conversation.

    One example holds a whole conversation, so a conversation must fit into a row.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    last = F.size("turns") - 1
    ends = F.filter(
        F.sequence(F.lit(0), last), lambda i: (F.get("turns", i)["role"] == REPLY_ROLE) | (i == last)
    )
    reply = F.get("turns", F.col("end"))
    trained = reply["role"] == REPLY_ROLE
    before = F.concat(F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("end")), _framed), ""), _opening(reply))
    start = F.length("before")
    return (
        turns.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
        .select("conv_id", "example", before.alias("before"), escaped(reply["text"]).alias("reply"), trained.alias("trained"))
        .select(
            "conv_id",
            "example",
            F.concat("before", "reply", F.lit(f"{TURN_END}\n")).alias("text"),
            start.alias("loss_start"),
            (start + F.when(F.col("trained"), F.length("reply")).otherwise(0)).alias("loss_end"),
        )
    )


def trained_text(text: str = "text") -> Column:
    """The part of an example that is trained on, as its author wrote it."""
    return unescaped(F.substring(text, F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))


def read_turns(text: Column) -> Column:
    """The (role, text) turns that an example's text frames."""

    def turn(framed: Column) -> Column:
        line = F.locate("\n", framed)
        role = F.substring(framed, F.lit(len(TURN_START) + 1), line - len(TURN_START) - 1)
        return F.struct(
            unescaped(F.replace(role, F.lit(LINE_IN_ROLE), F.lit("\n"))).alias("role"),
            unescaped(F.substring(framed, line + 1, F.length(framed))).alias("text"),
        )

    framed = F.split(text, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(framed, F.lit(1), F.size(framed) - 1), turn)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from their texts."""
    whole = F.max_by("text", "example")
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    replies = F.array_join(F.transform(F.array_sort("replies"), lambda r: r["reply"]), "")
    return (
        examples.groupBy("conv_id")
        .agg(
            whole.alias("whole"),
            F.collect_list(F.struct("example", trained_text().alias("reply"))).alias("replies"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .select("conv_id", read_turns(F.col("whole")).alias("turns"), replies.alias("loss"), "formatted_chars")
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
