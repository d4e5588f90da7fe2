"""Update a gold table incrementally, without a full rebuild."""

import json
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from deedbook import schemas
from deedbook.functions.dates import year_month
from deedbook.operators import gold
from deedbook.operators.cleaning import clean_sales
from deedbook.operators.enrichment import enrich, label_period
from deedbook.operators.joins import Lookup
from deedbook.operators.records import ID, ChangeSet, union_by_name
from deedbook.periods import DEFAULT_CALENDAR, PolicyCalendar, DateRange
from deedbook.plans.register import Register
from deedbook.sources import files
from deedbook.sources.lake import gold_table
from deedbook.sources.tables import Table

# Tables in which each row depends on a single group of sales, mapped to their build function and grouping keys.
_GROUPED_TABLES = {
    schemas.PERIOD_TABLE: (
        gold.price_by_postcode_period,
        ("postcode_district", "county", "period"),
    ),
    schemas.MONTHLY_TABLE: (
        gold.price_monthly_timeseries,
        ("postcode_district", "county", "year_month", "period"),
    ),
}


@dataclass(frozen=True)
class LiveGoldTable:
    """The period or monthly gold table, incrementally kept in sync with a register.

    Medians cannot be updated from deltas, so any group with an inserted, deleted or updated sale is recomputed
    from the relevant years of the register. All other rows are carried over, which assumes an unchanged area list.
    """

    register: Register
    areas: DataFrame
    folder: str
    name: str
    calendar: PolicyCalendar = DEFAULT_CALENDAR

    @property
    def table(self) -> Table:
        return gold_table(self.areas.sparkSession, self.folder, self.name)

    def open(self) -> "LiveGoldTable":
        """Rebuild the table unless it is already in sync with the register.

        It may be missing or stale, or an interrupted job may have left it partially written or one change ahead.
        """
        spark = self.table.spark
        deliveries = self.register.deliveries()
        if (
            not files.exists(spark, self._stamp)
            or set(json.loads(files.read_text(spark, self._stamp))) != deliveries
        ):
            self.table.replace(self._aggregate(self._sales(self.register.read())))
            self._note(deliveries)
        return self

    def apply_batches(self, updates: DataFrame) -> None:
        """Apply any unprocessed monthly batches to the table and its register."""
        self.register.merge_batches(updates, self.open().follow)

    def follow(self, change: ChangeSet, deliveries: set[str]) -> None:
        """Recompute the groups affected by a pending change, dropping any that have no sales left."""
        _, keys = _GROUPED_TABLES[self.name]
        removed = change.removed_from(self.register.read())
        added = change.added
        deltas = removed.withColumn("move", lit(-1)).unionByName(
            added.withColumn("move", lit(1))
        )
        net_deltas = (
            self._sales(deltas)
            .groupBy(*keys, ID, "price")
            .agg(F.sum("move").alias("move"))
        )
        affected_groups = Lookup(
            net_deltas.filter(col("move") != 0).select(*keys).distinct(), keys
        )
        candidate_records = self.register.read(self._spans_of(affected_groups.table))
        affected_sales = affected_groups.matched(
            self._sales(change.applied_to(candidate_records))
        )
        unaffected_rows = union_by_name(affected_groups.unmatched(self.table.read()))
        self.table.rewrite(unaffected_rows.unionByName(self._aggregate(affected_sales)))
        self._note(deliveries)

    def _spans_of(self, groups: DataFrame) -> list[DateRange]:
        """Return date ranges that cover all sales in the given groups."""
        if "year_month" not in groups.columns:
            return [
                self.calendar.periods[period]
                for period, in groups.select("period").distinct().collect()
            ]
        years = groups.select(col("year_month").substr(1, 4).cast("int")).distinct()
        return [
            DateRange(date(year, 1, 1), date(year, 12, 31)) for year, in years.collect()
        ]

    @property
    def _stamp(self) -> str:
        return f"{self.table.path}/_deliveries.json"

    def _note(self, deliveries: set[str]) -> None:
        files.create_text(self.table.spark, self._stamp, json.dumps(sorted(deliveries)))

    def _sales(self, records: DataFrame) -> DataFrame:
        return label_period(clean_sales(records, self.calendar)).withColumn(
            "year_month", year_month("transfer_date")
        )

    def _aggregate(self, sales: DataFrame) -> DataFrame:
        build_table, _ = _GROUPED_TABLES[self.name]
        return build_table(enrich(sales, self.areas))
