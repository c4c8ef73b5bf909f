"""Chat training examples: one for each assistant turn, with all turns before it as context.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break.  Only the text of an
example's last reply is trainable; ``loss_start`` and ``loss_chars`` say where it is.  Texts may hold anything: a ``<``
followed by backslashes and a ``|`` gets one more backslash, so no text can form a control string, and taking one
backslash away restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role(role: Column) -> Column:
    """Roles are one line: a backslash is written as ``\\b``, a line break as ``\\n``."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def _role_back(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def training_examples(turns: DataFrame) -> DataFrame:
    """Expand conversations into prefix-target examples.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are ordered by turn, then role, then
    text; null turns come first, null roles and texts are empty, and repeated rows are repeated turns.  Returns conv_id,
    example (from 0), text, loss_start (characters before the reply) and loss_chars.  If turns follow the last reply, or
    there is none, a last example holds the whole conversation and has nothing to train on (loss_chars null).
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    head = lambda t: F.concat(F.lit(START), _role(t["role"]), F.lit("\n"))
    whole = lambda t: F.concat(head(t), escaped(t["text"]), F.lit(END + "\n"))
    conversations = (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn("written", F.transform("turns", whole))
        .withColumn("last", F.size("turns") - 1)
    )
    wanted = F.filter(
        F.sequence(F.lit(0), F.col("last")), lambda i: (F.get("turns", i)["role"] == ASSISTANT) | (i == F.col("last"))
    )
    at, reply = F.col("at"), F.get("turns", F.col("at"))
    context = F.concat_ws("", F.slice("written", F.lit(1), at))
    trains = reply["role"] == ASSISTANT
    return conversations.select("*", F.posexplode(wanted).alias("example", "at")).select(
        "conv_id",
        "example",
        F.concat(context, F.get("written", at)).alias("text"),
        F.when(trains, F.length(context) + F.length(head(reply))).alias("loss_start"),
        F.when(trains, F.length(escaped(reply["text"]))).alias("loss_chars"),
    )


def read_examples(examples: DataFrame) -> DataFrame:
    """Conversations read back from their examples: conv_id, turns (role, text), replies (in order) and formatted_chars."""
    reply = unescaped(F.expr("substring(text, loss_start + 1, loss_chars)"))
    pieces = F.split(F.max_by("text", "example"), r"<\|im_end\|>\n")
    header = F.length(F.lit(START))
    parts = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.substring(p, header + 1, F.length(p)))
    role = lambda p: F.substring_index(p, "\n", 1)
    back = lambda p: F.struct(
        _role_back(role(p)).alias("role"), unescaped(F.substring(p, F.length(role(p)) + 2, F.length(p))).alias("text")
    )
    replies = F.sort_array(F.collect_list(F.when(F.col("loss_start").isNotNull(), F.struct("example", reply.alias("text")))))
    return examples.groupBy("conv_id").agg(
        F.transform(parts, back).alias("turns"), replies["text"].alias("replies"), F.sum(F.length("text")).alias("formatted_chars")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back and return digests of their turns and of what is trainable."""
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    trained = F.concat_ws("", "replies")
    return read_examples(training_examples(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
