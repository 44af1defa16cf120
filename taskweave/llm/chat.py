"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before
it are the context, and only its reply is trainable.  Turns are marked as

    <turn>role
    text</turn>

and a marker that occurs inside a text gets a backslash after its ``<``, which
``unescape`` takes away again, so any text survives the round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>"


def escape(text: Column) -> Column:
    """Mark control strings, also ones already escaped, with one backslash."""
    return F.regexp_replace(text, r"<(\\*/?turn>)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*/?turn>)", "<$1")


def expand_conversations(turns: DataFrame) -> DataFrame:
    """Training examples of ``turns`` (conv_id, turn, role, text).

    Returns one row per assistant turn: conv_id, example (from 0), last (no
    example of the conversation comes after it), text, loss_start (from 0) and
    loss_chars, which give the trainable part of the text in code points.
    Turns after the last reply, or of a conversation without one, follow in a
    last example that has nothing to train on, so no turn is lost.

    Turns are ordered by turn, ties by role and text; repeated rows are turns
    of their own.  A NULL role or text is empty; rows with a NULL conv_id form
    one conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    row = F.struct("turn", role.alias("role"), text.alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    whole = whole.select(
        "conv_id", F.size("rows").alias("n"),
        F.transform("rows", lambda t: F.concat(F.lit(OPEN), escape(t["role"]), F.lit("\n"))).alias("heads"),
        F.transform("rows", lambda t: escape(t["text"])).alias("texts"),
        F.filter(F.transform("rows", lambda t, i: F.when(t["role"] == "assistant", i)),
                 lambda i: i.isNotNull()).alias("replies"))
    # A target at n stands for the example without a reply.
    open_end = F.coalesce(F.array_max("replies"), F.lit(-1)) < F.col("n") - 1
    targets = F.when(open_end, F.concat("replies", F.array("n"))).otherwise(F.col("replies"))
    each = whole.withColumn("targets", targets).select(
        "*", F.posexplode("targets").alias("example", "target"))
    before = F.array_join(F.transform(
        F.slice(F.arrays_zip("heads", "texts"), 1, F.col("target")),
        lambda t: F.concat(t["heads"], t["texts"], F.lit(CLOSE))), "")
    each = each.select(
        "conv_id", "example", (F.col("example") == F.size("targets") - 1).alias("last"),
        F.concat(before, F.coalesce(F.get("heads", "target"), F.lit(""))).alias("context"),
        F.get("texts", "target").alias("reply"))
    return each.select(
        "conv_id", "example", "last",
        F.concat("context", F.coalesce(F.concat("reply", F.lit(CLOSE)), F.lit(""))).alias("text"),
        F.length("context").cast("long").alias("loss_start"),
        F.coalesce(F.length("reply"), F.lit(0)).cast("long").alias("loss_chars"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text: an array of structs (role, text)."""
    bodies = F.regexp_extract_all(text, F.lit(r"(?s)<turn>(.*?)</turn>"), F.lit(1))
    return F.transform(bodies, lambda b: F.struct(
        unescape(F.substring_index(b, "\n", 1)).alias("role"),
        unescape(F.substr(b, F.locate("\n", b) + 1)).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read the output of ``expand_conversations`` back, one row per
    conversation: its turns, what is trainable, and how long all of it is."""
    parts = examples.select(
        "conv_id", "example", F.length("text").alias("chars"),
        F.when(F.col("last"), read_turns(F.col("text"))).alias("turns"),
        unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_chars"))).alias("loss"))
    parts = parts.select(
        "conv_id", "example", "chars", "loss", F.size("turns").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"))
    loss = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))),
                                    lambda x: x["loss"]), "")
    return parts.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
        loss.alias("loss"), F.sum("chars").alias("formatted_chars"),
    ).select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
             F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
