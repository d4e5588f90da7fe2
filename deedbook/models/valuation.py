"""An automated valuation model that predicts a home's price from its location, attributes and sale date.

Log price is the sum of the market trend, the property code effects, the district trend, and postcode and home
effects estimated from earlier sales. The less data a local effect has, the more it is shrunk towards zero; unseen
ones are zero. The model is stored as a folder of Parquet tables, so it scales to the size of the full register.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    log,
    posexplode,
    struct,
    trim,
    trunc,
    upper,
)
from pyspark.sql.types import StructType

from deedbook.functions.dates import months_apart
from deedbook.functions.figures import clamp
from deedbook.models import trends
from deedbook.operators.homes import HOME_KEY, identify_homes, normalize_address
from deedbook.operators.joins import Lookup, join_lookup
from deedbook.operators.prices import median_price
from deedbook.operators.regression import with_fitted_values, fit_terms, term
from deedbook.sources.scratch import checkpointed
from deedbook.sources.tables import Table

_CATEGORICAL_COLUMNS = ("property_type", "old_new", "duration", "ppd_type")
_FEATURE_COLUMNS = ("quarter", *_CATEGORICAL_COLUMNS)
_DISTRICT_KEYS = ["postcode_district"]

# Typical log price variances: between postcodes in a district, homes in a postcode, and sales of the same home.
_POSTCODE_VARIANCE = 0.01
_HOME_VARIANCE = 0.02
_SALE_VARIANCE = 0.02

# Clip nominal and portfolio prices to these log price deviations from the district median and the fitted value.
_MAX_DEVIATION_FROM_MEDIAN = 1.5
_MAX_DEVIATION_FROM_FIT = 0.6


class ValuationModel:
    """A valuation model persisted in a folder. ``fit`` writes it, and any later session can ``score`` with it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def make_table(name: str, ddl: str) -> Table:
            return Table(spark, f"{folder}/{name}", StructType.fromDDL(ddl))

        self.market = make_table(
            "market",
            "last_quarter date, level double, slope double, typical_district double",
        )
        self.effects = make_table("effects", "term string, effect double")
        self.districts = make_table(
            "districts", "postcode_district string, level double, slope double"
        )
        self.postcodes = make_table(
            "postcodes", "postcode string, postcode_effect double"
        )
        self.homes = make_table(
            "homes",
            "postcode string, paon string, saon string, home_sales long, home_residual double",
        )

    def fit(self, sales: DataFrame) -> "ValuationModel":
        """Fit on clean sales and overwrite the stored model. Each stage fits the residuals of the coarser ones."""
        sales = _with_robust_log_price(_with_features(sales))
        cells = checkpointed(
            sales.groupBy(*_DISTRICT_KEYS, *_FEATURE_COLUMNS)
            .agg(count("*").alias("n"), F.sum("log_price").alias("total"))
            .withColumns(
                {
                    "group": col("postcode_district"),
                    "terms": array(*map(term, _FEATURE_COLUMNS)),
                }
            )
        )
        last_quarter = lit(cells.agg(F.max("quarter")).first()[0]).cast("date")
        self.effects.replace(_centre_effects(fit_terms(cells), cells))
        fitted_lookup = Lookup(
            with_fitted_values(
                cells.select(*_FEATURE_COLUMNS, "terms").distinct(), self.effects.read()
            ).drop("terms"),
            _FEATURE_COLUMNS,
        )
        self._fit_trends(fitted_lookup.join(cells), last_quarter)
        self._fit_addresses(fitted_lookup.join(sales), last_quarter)
        return self

    def score(self, sales: DataFrame) -> DataFrame:
        """Add ``predicted_price`` to clean sales. Returns no rows if the model was fitted on empty data."""
        market = self.market.read().first()
        features = self._with_code_effects(
            _with_features(sales.withColumn("original", struct(*sales.columns)))
        )
        for table, keys in (
            (self.districts, _DISTRICT_KEYS),
            (self.postcodes, ["postcode"]),
            (self.homes, HOME_KEY),
        ):
            features = join_lookup(features, table.read(), keys, "left")
        features = features.fillna(
            0, ["slope", "postcode_effect", "home_sales", "home_residual"]
        )

        level = coalesce("level", lit(market.typical_district)) + market.level
        time = _years_since(lit(market.last_quarter).cast("date"))
        home_weight = col("home_sales") / (
            col("home_sales") + _SALE_VARIANCE / _HOME_VARIANCE
        )
        log_price = (
            trends.extrapolate_trend(level, col("slope") + market.slope, time)
            + col("code_effects")
            + (1 - home_weight) * col("postcode_effect")
            + home_weight * col("home_residual")
        )
        scored = features.select(
            "original.*", trends.to_pounds(log_price).alias("predicted_price")
        )
        return scored.filter(lit(market.last_quarter is not None))

    def _fit_trends(self, cells: DataFrame, last_quarter: Column) -> None:
        """Fit the market trend to the quarter effects, and each district's trend to its residuals."""
        time = _years_since(last_quarter)
        residuals = cells.withColumns(
            {"time": time, "value": expr("total / n - fitted")}
        )
        self.districts.replace(
            trends.fit_recent_trend(
                residuals, _DISTRICT_KEYS, trends.LOCAL_HALF_LIFE_YEARS
            )
        )

        quarters = (
            cells.groupBy("quarter")
            .agg(F.sum("n").alias("n"))
            .withColumn("term", term("quarter"))
        )
        index = quarters.join(self.effects.read(), "term").withColumns(
            {"time": time, "value": col("effect")}
        )
        mean_residual = residuals.agg(F.sum(expr("n * value")) / F.sum("n")).scalar()
        market = trends.fit_recent_trend(index, [], trends.NATIONAL_HALF_LIFE_YEARS)
        self.market.replace(
            market.withColumns(
                {"last_quarter": last_quarter, "typical_district": mean_residual}
            )
        )

    def _fit_addresses(self, sales: DataFrame, last_quarter: Column) -> None:
        """Store each home's mean residual, and their precision-weighted mean per postcode, shrunk towards zero."""
        fitted = join_lookup(
            identify_homes(sales), self.districts.read(), _DISTRICT_KEYS
        )
        residual = expr("log_price - fitted - level") - col("slope") * _years_since(
            last_quarter
        )
        home_residual = avg(clamp(residual, _MAX_DEVIATION_FROM_FIT)).alias(
            "home_residual"
        )
        self.homes.replace(
            fitted.groupBy(*HOME_KEY).agg(count("*").alias("home_sales"), home_residual)
        )

        precision = 1 / (_HOME_VARIANCE + _SALE_VARIANCE / col("home_sales"))
        postcode_effect = F.sum(precision * col("home_residual")) / (
            F.sum(precision) + 1 / _POSTCODE_VARIANCE
        )
        self.postcodes.replace(
            self.homes.read()
            .groupBy("postcode")
            .agg(postcode_effect.alias("postcode_effect"))
        )

    def _with_code_effects(self, sales: DataFrame) -> DataFrame:
        effects = Lookup(self.effects.read(), ["term"])
        sales = sales.withColumn("code_effects", lit(0.0))
        for column in _CATEGORICAL_COLUMNS:
            joined = effects.join(sales.withColumn("term", term(column)), "left")
            sales = joined.withColumn(
                "code_effects", expr("code_effects + coalesce(effect, 0)")
            ).drop("effect")
        return sales


def _with_features(sales: DataFrame) -> DataFrame:
    normalized_codes = {column: trim(upper(column)) for column in _CATEGORICAL_COLUMNS}
    return normalize_address(sales).withColumns(
        {**normalized_codes, "quarter": trunc("transfer_date", "quarter")}
    )


def _with_robust_log_price(sales: DataFrame) -> DataFrame:
    log_median = log("median_price")
    with_median = join_lookup(
        sales, median_price(sales, _DISTRICT_KEYS), _DISTRICT_KEYS
    )
    return with_median.withColumn(
        "log_price",
        log_median + clamp(log("price") - log_median, _MAX_DEVIATION_FROM_MEDIAN),
    )


def _years_since(last_quarter: Column) -> Column:
    return months_apart(last_quarter, "quarter") / 12


def _centre_effects(effects: DataFrame, cells: DataFrame) -> DataFrame:
    """Centre each factor's effects on their sales-weighted mean, so that zero is a neutral default for unseen codes."""
    by_term = cells.select("n", posexplode("terms").alias("factor", "term")).groupBy(
        "factor", "term"
    )
    factor_window = Window.partitionBy("factor")
    mean_effect = F.sum(expr("n * effect")).over(factor_window) / F.sum("n").over(
        factor_window
    )
    return (
        by_term.agg(F.sum("n").alias("n"))
        .join(effects, "term")
        .withColumn("effect", col("effect") - mean_effect)
    )
