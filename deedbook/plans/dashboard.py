"""Serve the dashboard from the stored gold tables, without reading individual sales or writing to gold."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deedbook import schemas
from deedbook.analysis import dashboard
from deedbook.operators.enrichment import COMMUNITY_TIERS
from deedbook.operators.records import union_by_name
from deedbook.periods import COMPARED_PERIODS
from deedbook.plans.concurrency import run_concurrently
from deedbook.sources.areas import read_areas
from deedbook.sources.lake import read_gold
from deedbook.sources.tables import Table

log = logging.getLogger(__name__)

# Output columns when the panels are combined into a single table.
_FEED_COLUMNS = (
    *(
        "postcode_district",
        "county",
        "hk_concentration",
        "year_month",
        "period",
        "period_label",
    ),
    *("median_price", "hk_median_price", "national_median_price", "premium_pct"),
    *(
        "uplift_rank",
        "price_uplift_pct",
        "volume_change_pct",
        "baseline_txn_volume",
        "town",
        "latitude",
        "longitude",
    ),
)


def build_dashboard_panels(
    folder: str,
    areas: DataFrame,
    periods: Sequence[str] = COMPARED_PERIODS,
    tiers: Sequence[str] = COMMUNITY_TIERS,
) -> dict[str, DataFrame]:
    """Build a DataFrame per panel. ``periods`` filters the premium table and ``tiers`` the timeline's districts.

    A missing gold table is treated as empty. If the monthly table has no data, all panels are empty.
    """
    gold_tables = {
        name: read_gold(areas.sparkSession, folder, name) for name in schemas.GOLD
    }
    panels = {
        "price_timeline": dashboard.price_timeline(
            gold_tables[schemas.MONTHLY_TABLE], tiers
        ),
        "uplift_with_coordinates": dashboard.uplift_with_coordinates(
            gold_tables[schemas.UPLIFT_TABLE], areas
        ),
        "premium_table": dashboard.premium_table(
            gold_tables[schemas.COMPARISON_TABLE], periods
        ),
        "top_uplift": dashboard.top_uplift(gold_tables[schemas.UPLIFT_TABLE]),
    }
    if gold_tables[schemas.MONTHLY_TABLE].isEmpty():
        log.warning("no data is available in %s; build the gold tables first", folder)
        return {name: panel.limit(0) for name, panel in panels.items()}
    return panels


def union_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Union all panels, tagging each row with its ``panel`` and filling missing columns with null."""
    tagged_panels = (
        panel.withColumn("panel", lit(name)) for name, panel in panels.items()
    )
    return union_by_name(tagged_panels).select("panel", *_FEED_COLUMNS)


def publish_dashboard(
    spark: SparkSession,
    folder: str,
    config: str,
    destination: str,
    periods: Sequence[str] = COMPARED_PERIODS,
    tiers: Sequence[str] = COMMUNITY_TIERS,
) -> dict[str, int]:
    """Write each dashboard panel for the selected periods and tiers, using only the gold tables.

    Returns the row count of each panel.
    """
    panels = build_dashboard_panels(folder, read_areas(spark, config), periods, tiers)

    def write_panel(name: str) -> int:
        return Table(spark, f"{destination}/{name}", panels[name].schema).replace(
            panels[name]
        )

    return run_concurrently(spark, panels, write_panel)
