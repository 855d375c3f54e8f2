"""Current records and staging of the landed series.

Every monthly load lands the whole series again, so a record key appears once per load;
late and revised loads restate old periods.  ``current_records`` keeps the latest load of
each key; ``stage_series`` turns raw cells into usable monthly records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandmart.functions.text import ZERO_TOKENS, parse_measure

RECORD_KEY = ("geo_level", "category_code", "data_type_code", "seasonally_adj", "time_slot_id")
RAW_COLUMNS = ("cell_value", "error_data", "time_slot_id", "seasonally_adj", "category_code",
               "data_type_code", "geo_level", "_loaded_at")
SUPPRESSION_CODES = ("(NA)", "(S)", "(D)", "(X)")
STAGED_COLUMNS = ("period", "geo_level", "category_code", "data_type_code", "seasonally_adj",
                  "error_data", "sales_millions", "_loaded_at")


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key`` (NULL equal to NULL): the row greatest in ``order``, NULL lowest,
    remaining columns breaking ties so identical winners collapse to one.

    ``row_number() == 1`` over the key: Spark inserts a partial group limit before the
    shuffle, so every task keeps at most one row per key and a hot key is reduced where it
    lands instead of being gathered whole (measured faster than a max over a struct, which
    needs a sort-based aggregate).
    """
    others = [c for c in df.columns if c not in key]
    rank = list(order) + [c for c in others if c not in order]
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in rank])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_records(raw: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """The current raw series: per record key the rows of the greatest ``_loaded_at`` win;
    remaining ties go to the greatest ``cell_value`` (NULL lowest).  Late rows never replace
    newer ones because only ``_loaded_at`` decides.  Values are not cleaned here."""
    return latest_per_key(raw, key, ("_loaded_at", "cell_value")).select(*RAW_COLUMNS)


def series_as_of(raw: DataFrame, cutoff, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """The current series as it stood at ``cutoff``: later loads are ignored entirely."""
    cut = F.lit(cutoff).cast("timestamp_ntz") if not isinstance(cutoff, Column) else cutoff
    return current_records(raw.where(F.col("_loaded_at") <= cut), key)


def is_suppressed(cell: Column, codes: Sequence[str] = SUPPRESSION_CODES) -> Column:
    """NULL or an exact suppression code (case-sensitive, no trimming)."""
    return cell.isNull() | cell.isin(*codes)


def is_unusable_period(period: Column) -> Column:
    return period.isNull() | (period == F.lit("0"))


def drop_suppressed(df: DataFrame, col: str = "cell_value", codes: Sequence[str] = SUPPRESSION_CODES) -> DataFrame:
    return df.where(~is_suppressed(F.col(col), codes))


def drop_invalid_periods(df: DataFrame, col: str = "time_slot_id") -> DataFrame:
    return df.where(~is_unusable_period(F.col(col)))


def stage_series(raw: DataFrame, zero_tokens: Sequence[str] = ZERO_TOKENS, keep: Sequence[str] = ()) -> DataFrame:
    """Usable monthly records, repeats kept: suppressed cells and unusable periods are
    dropped; 'Z' is zero; other unreadable cells keep the row with a NULL measure.  Further
    columns named in ``keep`` stay.  One filter and one projection, no shuffle."""
    kept = drop_invalid_periods(drop_suppressed(raw))
    return kept.select(
        F.col("time_slot_id").alias("period"), "geo_level", "category_code", "data_type_code",
        "seasonally_adj", "error_data", parse_measure(F.col("cell_value"), zero_tokens).alias("sales_millions"),
        "_loaded_at", *keep,
    )
