"""Compact, persisted price histograms per county and month, for estimating medians at any coarser grain.

Each histogram counts sales in logarithmic price buckets, each 1% wider than the last (as in DDSketch;
Masson, Rim and Lee, 2019). No 32-bit price exceeds bucket 2,160, and a bucket's midpoint is within 0.5% of
every price in it. Histograms merge by summing counts, so the merge order does not matter.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    log,
    map_from_entries,
    sort_array,
    struct,
    year,
)
from pyspark.sql.types import MapType

from deedbook import schemas
from deedbook.functions.dates import month_start
from deedbook.operators.prices import median_price_by_level
from deedbook.sources import scratch
from deedbook.sources.tables import JournaledTable

BUCKET_RATIO = 1.01

_SUMMARY_SCHEMA = schemas.struct_of(
    county=schemas.STRING,
    month=schemas.DATE,
    sales_by_bucket=MapType(schemas.INT, schemas.LONG),
    year=schemas.INT,
)


class PriceSummaries:
    """A table with one price histogram per county and month, partitioned by year."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = JournaledTable(spark, path, _SUMMARY_SCHEMA, "year")

    def add(self, sales: DataFrame, label: str) -> None:
        """Merge cleaned sales, including late-arriving ones, into the histograms. Idempotent per ``label``."""
        applied_labels = self.table.recover()
        if label in applied_labels:
            return
        bucket = floor(log(BUCKET_RATIO, "price")).cast("int")
        counts = sales.groupBy(
            "county",
            month_start("transfer_date").alias("month"),
            bucket.alias("bucket"),
        ).count()
        if not applied_labels:
            self.table.start(_pack_bucket_counts(counts), [label])
            return
        counts = scratch.checkpointed(counts)
        years = self.table.partitions_of(counts.withColumn("year", year("month")))
        existing = _explode_bucket_counts(
            self.table.read().filter(col("year").isin(years))
        )
        merged = (
            counts.unionByName(existing)
            .groupBy("county", "month", "bucket")
            .agg(F.sum("count").alias("count"))
        )
        self.table.commit(
            self.table.gathered(_pack_bucket_counts(merged)), years, [label]
        )

    def yearly_medians(self) -> DataFrame:
        """Return the exact sale count and approximate median (within 0.5%) per year, nationally and by county."""
        midpoint = F.pow(BUCKET_RATIO, col("bucket") + 0.5)
        buckets = _explode_bucket_counts(self.table.read()).withColumns(
            {"year": year("month"), "price": midpoint}
        )
        levels = {"nation": ["year"], "county": ["year", "county"]}
        return median_price_by_level(buckets, levels, col("count")).select(
            col("level").alias("geo_level"),
            "county",
            "year",
            "sale_count",
            col("median_price").alias("approx_median_price"),
        )


def _pack_bucket_counts(counts: DataFrame) -> DataFrame:
    sales_by_bucket = map_from_entries(
        sort_array(collect_list(struct("bucket", "count")))
    )
    summaries = counts.groupBy("county", "month").agg(
        sales_by_bucket.alias("sales_by_bucket")
    )
    return summaries.withColumn("year", year("month"))


def _explode_bucket_counts(summaries: DataFrame) -> DataFrame:
    return summaries.select(
        "county", "month", explode("sales_by_bucket").alias("bucket", "count")
    )
