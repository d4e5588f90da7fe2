"""Schemas of the stored tables, in column order."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()


def struct_of(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by ``fields`` as nullable columns."""
    new_fields = [StructField(name, data_type) for name, data_type in fields.items()]
    return StructType([*(base or []), *new_fields])


# The sixteen fields of a source record, in the column order of the headerless CSV files.
RECORD = struct_of(
    transaction_id=STRING,
    price=INT,
    transfer_date=STRING,
    postcode=STRING,
    property_type=STRING,
    old_new=STRING,
    duration=STRING,
    paon=STRING,
    saon=STRING,
    street=STRING,
    locality=STRING,
    town_city=STRING,
    district=STRING,
    county=STRING,
    ppd_type=STRING,
    record_status=STRING,
)

# A record with the arrival date of its monthly batch; batch_date is null for historical records.
BATCH_RECORD = struct_of(RECORD, batch_date=DATE)

SILVER = struct_of(
    transaction_id=STRING,
    price=INT,
    transfer_date=DATE,
    postcode=STRING,
    postcode_district=STRING,
    property_type=STRING,
    old_new=STRING,
    duration=STRING,
    street=STRING,
    town_city=STRING,
    district=STRING,
    county=STRING,
    ppd_type=STRING,
    is_baseline=BOOLEAN,
    is_lotr_active=BOOLEAN,
    is_bno_active=BOOLEAN,
    is_post_wave=BOOLEAN,
    year=STRING,
)

ENRICHED = struct_of(
    SILVER, hk_concentration=STRING, is_hk_community=BOOLEAN, period=STRING
)

AREA = struct_of(
    region=STRING,
    county=STRING,
    district=STRING,
    postcodes=ArrayType(STRING),
    town=STRING,
    hk_concentration=STRING,
    notes=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
)

AREA_DOCUMENT = struct_of(version=STRING, description=STRING, areas=ArrayType(AREA))

LANDED_LINE = struct_of(line_id=LONG, file_path=STRING, line_text=STRING)

TEXT_FILE = struct_of(file_name=STRING, body=STRING)

STUDY_WINDOW = struct_of(
    window_name=STRING, kind=STRING, start_date=DATE, end_date=DATE
)

PERIOD_TABLE = "price_by_postcode_period"
MONTHLY_TABLE = "price_monthly_timeseries"
UPLIFT_TABLE = "uplift_summary"
COMPARISON_TABLE = "hk_vs_national_comparison"

GOLD = {
    PERIOD_TABLE: struct_of(
        postcode_district=STRING,
        county=STRING,
        period=STRING,
        hk_concentration=STRING,
        is_hk_community=BOOLEAN,
        median_price=DOUBLE,
        txn_volume=LONG,
        avg_price=DOUBLE,
    ),
    MONTHLY_TABLE: struct_of(
        postcode_district=STRING,
        county=STRING,
        year_month=STRING,
        hk_concentration=STRING,
        is_hk_community=BOOLEAN,
        period=STRING,
        median_price=DOUBLE,
        txn_count=LONG,
    ),
    UPLIFT_TABLE: struct_of(
        postcode_district=STRING,
        county=STRING,
        hk_concentration=STRING,
        baseline_median_price=DOUBLE,
        baseline_txn_volume=LONG,
        bno_median_price=DOUBLE,
        bno_txn_volume=LONG,
        price_uplift_pct=DOUBLE,
        volume_change_pct=DOUBLE,
    ),
    COMPARISON_TABLE: struct_of(
        period=STRING,
        hk_concentration=STRING,
        hk_median_price=DOUBLE,
        national_median_price=DOUBLE,
        premium_pct=DOUBLE,
    ),
}
