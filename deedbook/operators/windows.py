"""Range join of sales to a calendar of overlapping date windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    year,
)

from deedbook.operators.joins import join_lookup


def join_windows(sales: DataFrame, windows: DataFrame) -> DataFrame:
    """Join each sale to every window containing its date, adding ``window_name``. A null end date is open-ended.

    A range condition alone would compare every sale with every window. Windows are instead exploded into one row
    per year they overlap, which makes this an equi-join. Later sale years are clamped to the calendar's last year.
    """
    last_year = lit(
        windows.agg(F.max(year(greatest("start_date", "end_date")))).first()[0]
    ).cast("int")
    years = sequence(year("start_date"), coalesce(year("end_date"), last_year))
    windows_by_year = windows.select(
        "window_name", "start_date", "end_date", explode(years).alias("window_year")
    )

    sale_date = col("transfer_date")
    return (
        join_lookup(
            sales.withColumn("window_year", least(year(sale_date), last_year)),
            windows_by_year,
            ["window_year"],
        )
        .filter(sale_date.between(col("start_date"), coalesce("end_date", sale_date)))
        .drop("start_date", "end_date", "window_year")
    )
