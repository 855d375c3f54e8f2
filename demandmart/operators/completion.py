"""Regional sales without gaps: estimates for withheld, unreadable and missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandmart.functions.periods import index_to_period, month_index
from demandmart.operators.monthly_series import PLAIN_PERIOD

KEYS = ("nation", "region_code", "category_code")


def survey_values(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Known unadjusted sales by month ``idx``: regional ones (``of, region, idx, published``) and national
    ones (``of, idx, national``), where ``of`` holds nation and category."""
    rows = staged.where((F.col("data_type_code") == "SM") & (F.col("seasonally_adj") == "no") & F.col("period").rlike(PLAIN_PERIOD) & F.col("sales_millions").isNotNull())
    named = rows.select(F.struct(F.coalesce("parent_geo", "geo_level").alias("nation"), "category_code").alias("of"), "parent_geo",
                        F.col("geo_level").alias("region"), month_index("period").alias("idx"), "sales_millions")
    return (named.where("parent_geo is not null").select("of", "region", "idx", F.col("sales_millions").alias("published")),
            named.where("parent_geo is null").select("of", "idx", F.col("sales_millions").alias("national")))


def complete_sales(regional: DataFrame, national: DataFrame) -> DataFrame:
    """``nation, region_code, category_code, period, published, sales`` for every regional series and every
    month in which its nation or one of its regions has a value for the category.

    A gap is first put at the region's usual part of the national value in that calendar month.  What
    the nation sold beyond its published regions is then shared among the gaps in these proportions,
    so that regions add up.  Without a national value, or with one below the published regions, the
    first estimate stays.
    """
    months = regional.select("of", "idx").union(national.select("of", "idx")).distinct()
    part = F.when(F.col("national") > 0, F.greatest(F.lit(0.0), F.col("published") / F.col("national")))
    parts = regional.join(national, ["of", "idx"], "left").withColumn("part", part).withColumn("month", F.pmod(F.col("idx"), F.lit(12)))
    usual = parts.groupBy("of", "region", "month").agg(F.median("part").alias("month_part"))
    overall = parts.groupBy("of", "region").agg(F.median("part").alias("any_part"), F.greatest(F.lit(0.0), F.median("published")).alias("level"))
    grid = (overall.join(months, "of").withColumn("month", F.pmod(F.col("idx"), F.lit(12))).join(usual, ["of", "region", "month"], "left")
            .join(regional, ["of", "region", "idx"], "left").join(national, ["of", "idx"], "left"))
    guess = F.greatest(F.lit(0.0), F.coalesce(F.coalesce("month_part", "any_part") * F.col("national"), "level"))
    guessed = grid.withColumn("guess", F.when(F.col("published").isNull(), guess))
    sums = guessed.groupBy("of", "idx").agg(F.coalesce(F.sum("published"), F.lit(0.0)).alias("known"), F.sum("guess").alias("guesses"), F.count("guess").alias("gaps"))
    rest = F.col("national") - F.col("known")
    shared = F.when(F.col("guesses") > 0, rest * F.col("guess") / F.col("guesses")).otherwise(rest / F.col("gaps"))
    estimate = F.when(rest >= 0, shared).otherwise(F.col("guess"))
    return guessed.join(sums, ["of", "idx"]).select(
        "of.nation", F.col("region").alias("region_code"), "of.category_code", index_to_period("idx").alias("period"), "published", F.coalesce("published", estimate).alias("sales"))


def national_shortfalls(regional: DataFrame, national: DataFrame) -> DataFrame:
    """``nation, category_code, period, national, regions``: national values below the sum of their published regions."""
    sums = regional.groupBy("of", "idx").agg(F.sum("published").alias("regions"))
    return national.join(sums, ["of", "idx"]).where("national < regions").select("of.nation", "of.category_code", index_to_period("idx").alias("period"), "national", "regions")
