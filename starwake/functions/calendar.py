"""The warehouse's supported date range and its date dimension."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.functions.times import date_from_key, date_key, date_literal, date_to_key


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from `first` to `last`."""

    first: date = date(2020, 1, 1)
    last: date = date(2030, 12, 31)

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"not a usable calendar: {self.first} to {self.last}")

    def admits(self, date_col: Column) -> Column:
        """Return whether a date is valid for a fact row: either null or within the calendar range."""
        return date_col.isNull() | date_col.between(
            date_literal(self.first), date_literal(self.last)
        )

    def day(self, key: Column) -> Column:
        """Convert a date key to a date, or null if it is invalid or outside the calendar range."""
        return F.when(
            key.between(date_to_key(self.first), date_to_key(self.last)),
            date_from_key(key),
        )

    def dimension(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension with one row per day. Weeks are ISO weeks, and day_of_week is 0 for Sunday."""
        offsets_df = spark.range((self.last - self.first).days + 1, numPartitions=1)
        date_col = F.col("full_date")
        return offsets_df.select(
            F.date_add(date_literal(self.first), F.col("id").cast("int")).alias(
                "full_date"
            )
        ).select(
            date_key(date_col).alias("date_sk"),
            date_col,
            F.year(date_col).alias("year"),
            F.quarter(date_col).alias("quarter"),
            F.month(date_col).alias("month"),
            F.date_format(date_col, "MMMM").alias("month_name"),
            F.weekofyear(date_col).alias("week"),
            F.dayofmonth(date_col).alias("day_of_month"),
            (F.dayofweek(date_col) - 1).alias("day_of_week"),
            F.date_format(date_col, "EEEE").alias("day_name"),
            is_weekend(date_col).alias("is_weekend"),
        )


DEFAULT_CALENDAR = Calendar()


def is_weekend(date_col: Column) -> Column:
    return F.weekday(date_col) >= 5
