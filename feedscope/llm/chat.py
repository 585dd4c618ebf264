"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only the reply is trainable. The template writes a reply as
``<s>text</s>`` and any other turn as ``[INST]role``, a new line, the text and
``[/INST]``. Where a text or role itself holds one of these four marks, a
backslash goes in after the mark's first character, and one more where
backslashes stood there already; taking one away restores the text exactly.

A conversation that does not end with a reply also gives one example without a
target, so that the output holds every turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def escape(text: Column) -> Column:
    """Make the template's marks inside a text ordinary text."""
    return F.regexp_replace(text, r"([<\[])(\\*)(/?(?:s>|INST\]))", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)(/?(?:s>|INST\]))", "$1$2$3")


def prefix_targets(turns: DataFrame) -> DataFrame:
    """Examples from rows of (conv_id, turn, role, text).

    Returns conv_id, target (place of the trainable turn in its conversation,
    from 0; the number of turns where there is none), text, loss_start and
    loss_end (code points of the reply within text, end exclusive) and last
    (true on the one example that holds every turn). Null texts and roles are
    empty; turns with equal numbers are ordered by role and text; a null role
    is context.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turn = F.struct("turn", role.alias("role"), escape(text).alias("body"))
    talks = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    shown = F.transform(
        "t",
        lambda x: F.when(x["role"] == "assistant", F.concat(F.lit("<s>"), x["body"], F.lit("</s>"))).otherwise(
            F.concat(F.lit("[INST]"), escape(x["role"]), F.lit("\n"), x["body"], F.lit("[/INST]"))
        ),
    )
    count = F.size("t")
    replies = F.filter(F.sequence(F.lit(0), count - 1), lambda i: F.get(F.col("t"), i)["role"] == "assistant")
    open_end = F.element_at("t", -1)["role"] != "assistant"
    examples = talks.select(
        "conv_id", shown.alias("shown"), count.alias("count"),
        F.explode(F.when(open_end, F.concat(replies, F.array(count))).otherwise(replies)).alias("target"),
    ).select(
        "conv_id", "target", (F.col("target") >= F.col("count") - 1).alias("last"),
        (F.col("target") < F.col("count")).alias("trains"),
        F.array_join(F.slice("shown", F.lit(1), F.col("target")), "").alias("context"),
        F.coalesce(F.get("shown", F.col("target")), F.lit("")).alias("reply"),
    )
    before, size = F.char_length("context"), F.char_length("reply")
    return examples.select(
        "conv_id", "target", F.concat("context", "reply").alias("text"),
        F.when(F.col("trains"), before + 3).otherwise(before).alias("loss_start"),
        F.when(F.col("trains"), before + size - 4).otherwise(before).alias("loss_end"),
        "last",
    )


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, parsed from their text.

    Returns conv_id, turns (array of role and text, in order), loss (the text
    under the loss mask of all its examples, in order) and formatted_chars.
    """
    masked = F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    whole = F.collect_list(F.when(F.col("last"), F.col("text")))
    per_talk = examples.groupBy("conv_id").agg(
        F.get(whole, F.lit(0)).alias("whole"),
        F.array_sort(F.collect_list(F.struct("target", masked.alias("loss")))).alias("loss"),
        F.sum(F.char_length("text")).cast("long").alias("formatted_chars"),
    )

    def turn(x: Column) -> Column:
        body = F.substring(x, F.lit(7), F.char_length(x) - 13)
        cut = F.instr(body, "\n")
        other = F.struct(
            unescape(F.substring(body, F.lit(1), cut - 1)).alias("role"),
            unescape(F.substring(body, cut + 1, F.char_length(body))).alias("text"),
        )
        own = F.struct(
            F.lit("assistant").alias("role"), unescape(F.substring(x, F.lit(4), F.char_length(x) - 7)).alias("text")
        )
        return F.when(x.startswith("<s>"), own).otherwise(other)

    pieces = F.split("whole", r"(?<=</s>|\[/INST\])(?=<s>|\[INST\])")
    return per_talk.select(
        "conv_id",
        F.transform(pieces, turn).alias("turns"),
        F.array_join(F.transform("loss", lambda x: unescape(x["loss"])), "").alias("loss"),
        "formatted_chars",
    )
