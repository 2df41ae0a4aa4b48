"""Chat turns as training examples: one example for every assistant reply.

A turn is written as ``<s>[INST]role[/INST]text</s>``. An example holds all turns up to a reply, and
only that reply may be trained on: its place is given in characters. Control strings inside roles and
texts get a backslash after their first character, which reading takes out again: ``</s>`` becomes
``<\\/s>`` and ``<\\/s>`` becomes ``<\\\\/s>``, so no text can end a turn or start one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SPLIT, CLOSE = "<s>[INST]", "[/INST]", "</s>"
ADDED = r"(?<=<)\\(?=\\*/?s>)|(?<=\[)\\(?=\\*/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<=<)(?=\\*/?s>)|(?<=\[)(?=\\*/?INST\])", r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ADDED, "")


def reply_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text", reply_role: str = "assistant") -> DataFrame:
    """Expand conversations into one row for each reply, with all earlier turns before it.

    Returns the conversation's id, example (the number of turns in it), formatted, loss_start and
    loss_end (in characters of ``formatted``, end exclusive). A conversation that doesn't end with a reply has
    one more row with all its turns and an empty loss range. Null roles and texts count as empty. Turns are
    in order of their number, then role and text; rows without a number come first and repeated rows stay.
    Turns without a conversation id form one conversation. Other columns are ignored. Each example repeats what comes before
    its reply, so the output grows with the square of the turns in a conversation.
    """
    value = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    ordered = (turns.groupBy(F.col(conversation).alias("conv_id"))
               .agg(F.sort_array(F.collect_list(F.struct(
                   F.col(turn).alias("turn"), value(role).alias("role"), value(text).alias("text")))).alias("turns")))
    marked = F.transform("turns", lambda t: F.concat(F.lit(OPEN), escape(t.role), F.lit(SPLIT), escape(t.text), F.lit(CLOSE)))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda i: (F.get("turns", i - 1).role == reply_role) | (i == F.size("turns")))
    last = F.get("turns", F.col("example") - 1)
    end = F.char_length("formatted") - len(CLOSE)
    return (ordered.withColumn("marked", marked).withColumn("example", F.explode(ends))
            .withColumn("formatted", F.array_join(F.slice("marked", F.lit(1), F.col("example")), ""))
            .select("conv_id", "example", "formatted",
                    F.when(last.role == reply_role, end - F.char_length(escape(last.text))).otherwise(end).alias("loss_start"),
                    end.alias("loss_end")))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text, as an array of role and text."""
    parts = F.split(formatted, CLOSE, -1)
    whole = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return F.transform(whole, lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(OPEN) + 1)), SPLIT, 1)).alias("role"),
        unescape(F.substring_index(t, SPLIT, -1)).alias("text")))


def trained_text(formatted: Column, start: Column, end: Column) -> Column:
    """The text in the loss range, as it was before formatting."""
    return unescape(F.substr(formatted, start + 1, end - start))


def reply_digests(examples: DataFrame) -> DataFrame:
    """Read formatted examples back: digests of the turns and of the trained text of each conversation."""
    loss = trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_end"))
    read = (examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", loss.alias("loss")))), lambda x: x.loss), "").alias("loss"),
        F.sum(F.char_length("formatted")).alias("formatted_chars"))
        .withColumn("turns", read_turns(F.col("whole"))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.encode(said, "UTF-8"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2(F.encode("loss", "UTF-8"), 256).alias("loss_sha256"),
        "formatted_chars")
