"""Screen news themes by how their daily share leads an outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def theme_screening(docs: DataFrame, outcome: DataFrame, days: DataFrame) -> DataFrame:
    """Correlation of each theme's share of a day's documents with the next day's outcome, per panel.

    ``docs`` has date and themes (separated by semicolons), ``outcome`` panel_id, date and y, a row for every
    day, and ``days`` the dates to use. Every theme of a document on these dates is reported, however rare.
    Days without a theme count as share 0 but are never built: they add nothing to the sums of shares and
    products, and the outcome is centred beforehand. Days without documents have no share and form no pair.
    """
    docs = docs.join(F.broadcast(days.select("date").distinct()), "date")
    totals = docs.groupBy("date").agg(F.count("*").alias("total"))
    themes = F.array_distinct(F.filter(F.split("themes", ";"), lambda t: t != ""))
    daily = docs.select("date", F.explode(themes).alias("theme")).groupBy("theme", "date").agg(F.count("*").alias("n"))

    known = outcome.join(days.select("date").distinct(), "date").select("panel_id", "date", F.col("y").cast("double").alias("y"))
    later = known.select("panel_id", F.date_sub("date", 1).alias("date"), "y")
    own = Window.partitionBy("panel_id")  # at most one row for each day of the calendar
    paired = known.select("panel_id", "date").join(later, ["panel_id", "date"], "left").join(totals, "date")
    paired = paired.withColumns({"pairs": F.count("y").over(own), "y": F.col("y") - F.avg("y").over(own)})
    paired = paired.withColumns({"yy": F.sum(F.col("y") * F.col("y")).over(own), "flat": (F.min("y").over(own) == F.max("y").over(own))})

    share = F.when(F.col("y").isNotNull(), F.col("n") / F.col("total"))
    sums = daily.join(paired, "date").withColumn("x", share).groupBy("panel_id", "theme").agg(
        F.sum("n").alias("documents"),
        F.count("*").alias("days"),
        F.max("pairs").alias("pairs"),
        F.count("x").alias("seen"),
        F.min("x").alias("low"),
        F.max("x").alias("high"),
        F.sum("x").alias("sx"),
        F.sum(F.col("x") * F.col("x")).alias("xx"),
        F.sum(F.col("x") * F.col("y")).alias("xy"),
        F.max("yy").alias("yy"),
        F.max("flat").alias("flat"),
    )
    constant = F.col("flat") | (F.col("seen") == 0) | ((F.col("seen") == F.col("pairs")) & (F.col("low") == F.col("high")))
    spread = F.sqrt((F.col("xx") - F.col("sx") * F.col("sx") / F.col("pairs")) * F.col("yy"))
    corr = F.when((F.col("pairs") >= 2) & ~constant, F.try_divide("xy", spread))
    return sums.select("panel_id", "theme", "documents", "days", "pairs", corr.alias("lead_corr"))
