"""Values of single series records: their history over the loads, and values out of line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandmart.functions.periods import month_index
from demandmart.operators.staging import RECORD_KEY


def series_value_history(raw: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Every value a record ever had, with the span of load times in which it was current.

    Loads that repeat the value before them extend its span; a value that returns later starts a
    new one.  Of several values in one load the greatest counts, NULL lowest.  ``valid_to`` is
    NULL for the current value.
    """
    loads = raw.groupBy(*key, "_loaded_at").agg(F.max("cell_value").alias("cell_value"))
    by_time = Window.partitionBy(*key).orderBy("_loaded_at")
    starts = loads.withColumn("_before", F.lag(F.struct("cell_value")).over(by_time)).where(
        F.col("_before").isNull() | ~F.col("_before.cell_value").eqNullSafe(F.col("cell_value")))
    valid_to = F.lead("_loaded_at").over(by_time)
    return starts.select(*key, "cell_value", F.col("_loaded_at").alias("valid_from"), valid_to.alias("valid_to"),
                         valid_to.isNull().alias("is_current"))


def suspect_values(fact: DataFrame, series: Sequence[str] = ("region_code", "category_code", "seasonally_adj"),
                   months: int = 6, band: float = 5.0) -> DataFrame:
    """Rows whose value is less than ``1 / band`` or more than ``band`` times what is typical
    around them: the median of the other values of the series within ``months`` months.

    Rows without neighbours, or with a typical value of zero or less, are not judged.
    """
    value = F.col("sales_millions")
    rows = fact.withColumn("_idx", month_index("period", calendar_only=True)).where(F.col("_idx").isNotNull() & value.isNotNull())
    around = Window.partitionBy(*series).orderBy("_idx").rangeBetween(-months, months)
    near = rows.withColumn("_near", F.array_sort(F.collect_list(value).over(around)))
    own = F.array_position("_near", value).cast("int") - 1
    others = near.withColumn("_own", own).withColumn("_others", F.filter("_near", lambda v, i: i != F.col("_own")))
    n = F.size("_others")
    low, high = F.get("_others", F.floor((n - 1) / 2).cast("int")), F.get("_others", F.floor(n / 2).cast("int"))
    judged = others.where(n > 0).withColumn("typical", (low + high) / 2).where("typical > 0")
    return judged.where((value < F.col("typical") / band) | (value > F.col("typical") * band)).select(
        "period", *series, "sales_millions", "typical")
