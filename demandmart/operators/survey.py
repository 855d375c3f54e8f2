"""Reports over the survey, whose regions add up to nations: subtotals at every level and past
seasons that resemble the latest one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandmart.functions.periods import index_to_period, month_index, period_month, period_year, season_of, valid_month
from demandmart.operators.monthly_series import PLAIN_PERIOD

#: Categories that are totals of others.
TOTALS = ("44", "44X72", "448", "452")
#: Values that a season of twelve months needs, and months that two matched values may lie apart.
LEAST_MONTHS, APART = 10, 2
#: Current and past seasons compared in one task's row.
CURRENT_BLOCK, PAST_BLOCK = 256, 4096


def sales_subtotals(staged: DataFrame) -> DataFrame:
    """Sales and rows per place, category and time at every level: ``all``, ``nation`` or ``region``;
    ``all`` or ``category``; ``all``, ``year`` or ``season``.

    ``staged`` holds ``geo_level`` and ``parent_geo``.  Columns that a level sums over are NULL; a
    level's name tells them from a real NULL.  Rows are added up once at the finest level, and only
    those sums are repeated for the others.
    """
    month = period_month("period")
    rows = staged.where((F.col("data_type_code") == "SM") & (F.col("seasonally_adj") == "no") & F.col("parent_geo").isNotNull() & valid_month(month)
                        & ~F.coalesce(F.col("category_code").isin(*TOTALS), F.lit(False)))
    finest = rows.groupBy(F.col("parent_geo").alias("nation"), F.col("geo_level").alias("region_code"), "category_code",
                          period_year("period").alias("year"), season_of(month).alias("season")).agg(
        F.sum("sales_millions").alias("sales"), F.count(F.lit(1)).alias("n"))
    places = {"all": [], "nation": ["nation"], "region": ["nation", "region_code"]}
    times = {"all": [], "year": ["year"], "season": ["year", "season"]}
    sets = [[*place, *category, *time] for place in places.values() for category in ([], ["category_code"]) for time in times.values()]
    columns = ["nation", "region_code", "category_code", "year", "season"]
    sums = finest.groupingSets([[F.col(c) for c in one] for one in sets], *map(F.col, columns)).agg(
        F.sum("sales").alias("sales_millions"), F.sum("n").alias("n_rows"), *(F.grouping(c).alias(f"no_{c}") for c in columns))

    def level(*options: tuple[str, str]) -> Column:
        named = F.lit("all")
        for column, name in options:
            named = F.when(F.col(f"no_{column}") == 0, name).otherwise(named)
        return named

    return sums.select(level(("nation", "nation"), ("region_code", "region")).alias("place_level"), "nation", "region_code",
                       level(("category_code", "category")).alias("category_level"), "category_code",
                       level(("year", "year"), ("season", "season")).alias("time_level"), "year", "season", "sales_millions", "n_rows")


def warped_distance(a: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Time-warping distance of one season to each of ``others`` (rows), all with values in the same
    months or NaN where there is none: the least sum of squared differences over paths that move to
    the next value of either season or both and match values at most ``APART`` months apart."""
    result = np.empty(len(others))
    here = np.flatnonzero(~np.isnan(a))
    patterns, which = np.unique(np.isnan(others), axis=0, return_inverse=True)
    for number, missing in enumerate(patterns):
        rows, there = np.flatnonzero(which.ravel() == number), np.flatnonzero(~missing)
        last = np.full((len(there) + 1, len(rows)), np.inf)
        last[0] = 0
        for i in here:
            best = np.full_like(last, np.inf)
            for k, j in enumerate(there, 1):
                if abs(i - j) <= APART:
                    best[k] = (a[i] - others[rows, j])**2 + np.minimum(np.minimum(last[k], last[k - 1]), best[k - 1])
            last = best
        result[rows] = last[-1]
    return result


def months_around(others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and largest value of each season within ``APART`` months of each month; infinite without any."""
    padded = np.pad(others, ((0, 0), (APART, APART)), constant_values=np.nan)
    around = np.lib.stride_tricks.sliding_window_view(padded, 2 * APART + 1, axis=1)
    return np.where(np.isnan(around), np.inf, around).min(2), np.where(np.isnan(around), -np.inf, around).max(2)


def least_distance(a: np.ndarray, others: np.ndarray, around: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """No warped distance to ``others`` is smaller: each value of ``a`` meets one of the months around it.
    ``around`` are the :func:`months_around` of ``others``, if known."""
    low, high = around or months_around(others)
    gap = np.maximum(np.maximum(low - a, a - high), 0)
    return np.where(np.isnan(a) | np.isinf(gap), 0, gap**2).sum(1)


def nearest_season(a: np.ndarray, past: np.ndarray, order: np.ndarray, around: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[float, int]:
    """The smallest distance and its row of ``past``; ties go to the row first in ``order``.  Only rows
    whose lower bound reaches the best distance so far are compared in full."""
    bounds, best, row = least_distance(a, past, around), np.inf, -1
    for part in np.array_split(np.argsort(bounds, kind="stable"), max(1, len(past) // 64)):
        part = part[bounds[part] <= best + 1e-12]
        if not len(part):
            break
        for distance, at in zip(warped_distance(a, past[part]).tolist(), part.tolist()):
            if distance < best or distance == best < np.inf and order[at] < order[row]:
                best, row = distance, at
    return best, row


def similar_seasons(staged: DataFrame) -> DataFrame:
    """``nation, region_code, category_code, match_region, match_end, distance``: for each series' latest
    twelve months the earlier twelve, of any region of the nation, with the most similar course.

    Seasons are divided by their own mean and compared within one nation and category, in blocks.
    """
    rows = staged.where((F.col("data_type_code") == "SM") & (F.col("seasonally_adj") == "no") & (F.col("sales_millions") > 0) & F.col("period").rlike(PLAIN_PERIOD)).select(
        F.struct(F.coalesce("parent_geo", "geo_level").alias("nation"), "category_code").alias("of"), F.col("geo_level").alias("region"), month_index("period").alias("idx"), F.col("sales_millions").alias("v"))
    latest = rows.agg(F.max("idx")).first()[0] or 0
    age = latest - F.col("idx")
    seasons = rows.groupBy("of", "region", F.floor(age / 12).cast("int").alias("back")).agg(
        F.map_from_entries(F.collect_list(F.struct((11 - age % 12).cast("int"), "v"))).alias("months"), F.avg("v").alias("mean"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_MONTHS)
    course = F.transform(F.sequence(F.lit(0), F.lit(11)), lambda at: F.coalesce(F.try_element_at("months", at) / F.col("mean"), F.lit(float("nan"))))
    seasons = seasons.select("of", "region", "back", course.alias("course"))

    def block_counts(some: DataFrame, rows_each: int) -> DataFrame:
        return some.groupBy("of").agg(F.ceil(F.count(F.lit(1)) / rows_each).alias("blocks"))

    def blocks(some: DataFrame, counts: DataFrame, name: str) -> DataFrame:
        return some.join(counts, "of").groupBy("of", F.pmod(F.xxhash64("region", "back"), F.col("blocks")).alias(f"{name}_block")).agg(
            F.collect_list(F.struct("region", "back", "course")).alias(name))

    found = "array<struct<region:string,distance:double,back:int,match_region:string>>"
    kind = pa.list_(pa.struct([("region", pa.string()), ("distance", pa.float64()), ("back", pa.int32()), ("match_region", pa.string())]))

    @F.arrow_udf(found)
    def nearest(current: pa.Array, past: pa.Array) -> pa.Array:
        result = []
        for own, others in zip(current.to_pylist(), past.to_pylist()):
            others.sort(key=lambda s: (s["back"], s["region"].encode()))
            table = np.array([s["course"] for s in others])
            order, around, matches = np.arange(len(table)), months_around(table), []
            for season in own:
                distance, row = nearest_season(np.array(season["course"]), table, order, around)
                if row >= 0:
                    matches.append({"region": season["region"], "distance": distance, "back": others[row]["back"], "match_region": others[row]["region"]})
            result.append(matches)
        return pa.array(result, kind)

    # Current seasons are few next to past ones, so they go to each block of those.  Blocks are small but
    # take long, so they are dealt over a fixed number of tasks that doesn't shrink with their size.
    tasks = 4 * staged.sparkSession.sparkContext.defaultParallelism
    latest_ones, past = seasons.where("back = 0"), seasons.where("back > 0")
    past_counts = block_counts(past, PAST_BLOCK)
    current = blocks(latest_ones, block_counts(latest_ones, CURRENT_BLOCK), "current").join(past_counts, "of").select(
        "of", "current", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("past_block"))
    pairs = current.repartition(tasks, "of", "past_block").join(blocks(past, past_counts, "past").repartition(tasks, "of", "past_block"), ["of", "past_block"])
    best = pairs.select("of", F.inline(nearest("current", "past"))).groupBy("of", "region").agg(F.min(F.struct("distance", "back", "match_region")).alias("m"))
    return best.select("of.nation", F.col("region").alias("region_code"), "of.category_code", "m.match_region",
                       index_to_period(latest - 12 * F.col("m.back")).alias("match_end"), "m.distance")
