"""Render dialogues from the view of each participant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpane.llm.tables import let, small_side, stored

# Roles that set the scene and don't take part.
SCENE = ("system",)
OPEN, CLOSE = "<|{}|>", "<|end|>\n"


def rotate_perspectives(turns: DataFrame, block: int = 256) -> DataFrame:
    """One training text for each participant, who speaks in it as the assistant.

    ``turns`` has conv_id, turn, role and text, and ``role`` names the speaker. For
    every participant, their own turns stand as ``<|assistant|>``, those of others
    as ``<|user|>`` with the speaker's name, and system turns as ``<|system|>``.

    Dialogues are rendered in blocks of ``block`` turn numbers, so that a long one spans many rows.
    Every participant of the dialogue has a view of each block, also where they are silent. A block
    begins with the system turns of all earlier blocks; other earlier turns stand only in their own
    block. Returns conv_id, block, speaker, n_turns (without those from earlier
    blocks), n_targets, text and targets: where the
    assistant's words and their end marks stand in ``text``, as (start, end) in
    characters from 0. Only these count for training.

    Turns are ordered by number, then speaker, then text. Repeated rows count
    once. A null role is the speaker ``unknown``, a null text is empty, and null
    turn numbers come first in block 0. Null conv_ids form one dialogue. A
    dialogue without participants has no row. Other columns are left out.
    """
    numbered = turns.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / block), F.lit(0)).cast("long").alias("block"),
        F.coalesce("turn", F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    said = F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("own")
    blocks = numbered.distinct().groupBy("conv_id", "block").agg(said)

    # Dialogues of many blocks: who takes part, and the system turns.
    long = numbered.groupBy("conv_id").agg(F.min("block").alias("first"), F.max("block").alias("last")).where("first < last")
    long = small_side(stored(long.select(F.col("conv_id").alias("long_id")), "long"))
    scene = F.col("role").isin(*SCENE)
    casts = numbered.join(long, F.col("conv_id").eqNullSafe(F.col("long_id")), "left_semi").groupBy(F.col("conv_id").alias("cast_id")).agg(
        F.collect_set(F.when(~scene, F.col("role"))).alias("cast"),
        F.collect_set(F.when(scene, F.struct("block", "turn", "role", "text"))).alias("scene"),
    )
    blocks = blocks.join(small_side(stored(casts, "casts")), F.col("conv_id").eqNullSafe(F.col("cast_id")), "left")
    earlier = F.array_sort(F.filter("scene", lambda x: x["block"] < F.col("block")))
    earlier = F.transform(earlier, lambda x: F.struct(x["turn"].alias("turn"), x["role"].alias("role"), x["text"].alias("text")))
    speakers = F.array_except(F.array_distinct(F.col("own.role")), F.array(*[F.lit(x) for x in SCENE]))
    views = blocks.select(
        "conv_id",
        "block",
        F.size("own").cast("long").alias("n_turns"),
        F.when(F.col("scene").isNull(), F.col("own")).otherwise(F.concat(earlier, "own")).alias("said"),
        F.explode(F.coalesce("cast", speakers)).alias("speaker"),
    )

    def line(x):
        head = (
            F.when(x["role"] == F.col("speaker"), F.lit(OPEN.format("assistant")))
            .when(x["role"].isin(*SCENE), F.concat(F.lit("<|"), x["role"], F.lit("|>")))
            .otherwise(F.concat(F.lit(OPEN.format("user")), x["role"], F.lit(": ")))
        )
        return F.struct(
            head.alias("head"),
            F.concat(x["text"], F.lit(CLOSE)).alias("body"),
            (x["role"] == F.col("speaker")).alias("own"),
        )

    def spans(lines):
        """Walk over the lines with the position reached, and note where own words stand."""
        empty = F.array().cast("array<struct<start:int,end:int>>")
        start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

        def step(state, x):
            begin = state["at"] + F.length(x["head"])
            end = begin + F.length(x["body"])
            own = F.array(F.struct(begin.alias("start"), end.alias("end")))
            return F.struct(end.alias("at"), F.when(x["own"], F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"))

        return F.aggregate(lines, start, step, lambda state: state["spans"])

    def render(lines):
        text = F.array_join(F.transform(lines, lambda x: F.concat(x["head"], x["body"])), "")
        return F.struct(text.alias("text"), spans(lines).alias("targets"))

    shown = views.withColumn("shown", let(F.transform("said", line), render))
    return shown.select(
        "conv_id",
        "block",
        "speaker",
        "n_turns",
        F.size("shown.targets").cast("long").alias("n_targets"),
        "shown.text",
        "shown.targets",
    )
