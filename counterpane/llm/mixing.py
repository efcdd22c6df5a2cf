"""Repeat documents so that sources reach target shares of a training mixture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpane.llm.tables import small_side, stored


def repetition_rates(
    docs: DataFrame, targets: dict[str, float] | None = None, epochs: float = 1.0, temper: float = 0.7
) -> DataFrame:
    """Mean number of copies for each source: columns source, n_bytes, rate.

    The mixture has ``epochs`` times the bytes of ``docs``. ``targets`` gives
    each source's weight in it, and a source without one gets none. By default
    the weight is the source's own share to the power ``temper``, which lifts
    small sources.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("n_bytes"))
    sizes = stored(sizes, "sizes")
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 1
    if targets is None:
        weight = F.pow(F.col("n_bytes") / total, F.lit(temper))
    else:
        chosen = F.lit(None).cast("double")
        for source, value in targets.items():
            chosen = F.when(F.col("source") == source, F.lit(float(value))).otherwise(chosen)
        weight = F.coalesce(chosen, F.lit(0.0))
    weighted = stored(sizes.withColumn("weight", weight), "weights")
    whole = weighted.agg(F.sum("weight")).first()[0] or 1.0
    return weighted.select("source", "n_bytes", (F.col("weight") / whole * total * epochs / F.col("n_bytes")).alias("rate"))


def poisson_steps(rate):
    """Distribution function of a Poisson variable at 0, 1, 2, ... up to where a double no longer tells it from 1."""
    most = F.ceil(rate + 12 * F.sqrt(rate) + 40).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def step(state, k):
        log_p = state["log_p"] + F.ln(rate) - F.ln(k)
        total = state["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps"))

    steps = F.aggregate(F.sequence(F.lit(1), most), start, step, lambda state: state["steps"])
    return F.when(rate > 0, steps).otherwise(F.array(F.lit(1.0)))


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 17) -> DataFrame:
    """Repeat each row of ``docs`` by a Poisson count with its source's mean rate, and shuffle all copies.

    A hash of the seed and doc_id is the uniform number whose place in the
    distribution function is the count, so that a rerun or a lost task gives the
    same copies. Rows that share a doc_id have the same count. Sources missing
    from ``rates`` get none; a null source is a source of its own. Returns the
    columns of ``docs``, whatever their names, and in shuffled order.
    """
    steps = rates.select(F.col("source").alias("from"), poisson_steps(F.col("rate")).alias("steps"))
    steps = small_side(stored(steps, "steps"))
    uniform = F.xxhash64(F.lit(seed), "doc_id").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.col("source").alias("own"), uniform.alias("u"))
    counted = rows.join(steps, F.col("own").eqNullSafe(F.col("from")))
    counted = counted.select("doc", "doc_id", F.size(F.filter("steps", lambda s: s <= F.col("u"))).alias("copies"))
    copied = counted.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    order = F.xxhash64(F.lit(seed + 1), "doc_id", "copy")
    return copied.select("doc", order.alias("order")).repartition("order").sortWithinPartitions("order").select("doc.*")
