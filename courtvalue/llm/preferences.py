"""Preference training examples from pairs of conversations.

The turns that both conversations begin with are the prompt and are rendered once. What
follows is a completion on each side, of which only the assistant's words are learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def opening(said: Column) -> Column:
    """The marker that tells who speaks; a model is given it."""
    return F.concat(F.lit("<|"), F.coalesce(said["role"], F.lit("")), F.lit("|>\n"))


def content(said: Column) -> Column:
    """What is said, and the marker that ends a turn."""
    return F.concat(F.coalesce(said["text"], F.lit("")), F.lit("<|end|>\n"))


def completion(turns: Column, side: str) -> Column:
    """Pieces (text, learned) of one side's turns; put together, their texts are the completion."""

    def pieces(turn: Column) -> Column:
        said = turn[side]
        learned = F.coalesce(said["role"] == "assistant", F.lit(False))
        piece = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
        return F.array(piece(opening(said), F.lit(False)), piece(content(said), learned))

    return F.flatten(F.transform(F.filter(turns, lambda t: t[side].isNotNull()), pieces))


def format_preferences(turns: DataFrame) -> DataFrame:
    """Render pairs of a chosen and a rejected conversation as one prompt and two masked completions.

    ``turns`` has pair_id, chosen (boolean), turn, role and text; other columns are ignored. Returns one row per
    pair: pair_id, prompt (text), and chosen and rejected, which are arrays of pieces (text, learned). A loss is taken
    on the learned ones: what the assistant says, with the end of its turn but without the marker before it.

    The prompt is the longest run of first turns that are equal in number, role and text on both sides; null
    equals null, and a null text is rendered as empty. A side that has no turn left has an empty completion,
    and a pair with one side only has an empty prompt. Repeated rows of one turn count once, the smallest first
    if they differ. Rows without pair_id, chosen or turn are left out; an empty table gives no pairs.
    """
    whole = turns.where("pair_id IS NOT NULL AND chosen IS NOT NULL AND turn IS NOT NULL")
    sides = whole.select("pair_id", "chosen", "turn", "role", "text").repartition("pair_id").groupBy("pair_id", "turn").agg(
        F.min(F.when(F.col("chosen"), F.struct("role", "text"))).alias("yes"),
        F.min(F.when(~F.col("chosen"), F.struct("role", "text"))).alias("no"),
    )
    pairs = sides.groupBy("pair_id").agg(F.sort_array(F.collect_list(F.struct("turn", "yes", "no"))).alias("all"))
    differs = F.array_position(F.transform("all", lambda t: ~t["yes"].eqNullSafe(t["no"])), True).cast("int")
    pairs = pairs.withColumn("shared", F.when(differs == 0, F.size("all")).otherwise(differs - 1))
    rest = F.slice("all", F.col("shared") + 1, F.size("all"))
    prompt = F.transform(F.slice("all", F.lit(1), F.col("shared")), lambda t: F.concat(opening(t["yes"]), content(t["yes"])))
    return pairs.select(
        "pair_id", F.array_join(prompt, "").alias("prompt"), completion(rest, "yes").alias("chosen"), completion(rest, "no").alias("rejected")
    )
