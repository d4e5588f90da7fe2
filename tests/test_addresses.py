"""Tests for address resolution. All addresses and misspellings are synthetic."""

import random

import pytest

from deedbook import limits
from deedbook.analysis.repeat_sales import repeat_sale_pairs, resolved_sale_pairs
from deedbook.operators.cleaning import clean_sales
from deedbook.operators.joins import join_null_safe
from deedbook.quality.addresses import (
    RAW_ADDRESS_COLUMNS,
    resolve_addresses,
    with_resolved_homes,
)
from tests.support import create_df, make_record, collect_sorted_rows

NEIGHBOURS = [
    make_record("neighbour", postcode=postcode, paon=paon)
    for postcode in ("AB1 2CD", "AB1 2CE")
    for paon in "89"
]


def resolve_record_addresses(spark, records):
    """Join each record to its resolved address, excluding the neighbour records from the result."""
    df = create_df(spark, records)
    return join_null_safe(df, resolve_addresses(df), RAW_ADDRESS_COLUMNS).where(
        "transaction_id != 'neighbour'"
    )


def make_address_record(
    postcode="AB1 2CD", paon="1", saon="FLAT 2", street="ST MARY'S ROAD", **overrides
):
    return make_record(
        postcode=postcode, paon=paon, saon=saon, street=street, **overrides
    )


@pytest.mark.parametrize("max_broadcast_rows", [1000, 0])
def test_address_variants_resolve_to_same_home_id(spark, set_limit, max_broadcast_rows):
    set_limit(limits.BROADCAST_ROWS, max_broadcast_rows)
    neighbours = [{**row, "street": "ST MARYS RD"} for row in NEIGHBOURS]
    variants = [
        make_address_record(),
        make_address_record(" ab12cd\t", "No. 1", "Apt 2", "St. Marys Rd"),
        make_address_record(saon="FLT2", street=None, town_city=None),
    ]
    bad_postcode_records = [
        make_address_record(postcode)
        for postcode in (
            "AB1 2XD",
            "AB1 2DC",
            "BA1 2CD",
            "A1 2CD",
            "AB11 2CD",
            "AB1",
            "",
            "UNKNOWN",
            None,
        )
    ]
    resolved_df = resolve_record_addresses(
        spark, [*neighbours, *variants, *bad_postcode_records]
    )
    assert resolved_df.select("home_id").distinct().count() == 1
    assert collect_sorted_rows(
        resolved_df.groupBy(
            "home_postcode", "home_paon", "home_saon", "resolution"
        ).count()
    ) == [
        ("AB1 2CD", "1", "FLAT 2", "corrected_postcode", len(bad_postcode_records)),
        ("AB1 2CD", "1", "FLAT 2", "postcode", len(variants)),
    ]


def test_distinct_homes_get_distinct_ids(spark):
    homes = [
        make_address_record(street="MILL ROAD"),
        make_address_record("AB1 2CE", street="MILL ROAD"),
        make_address_record("AB1 2CF", street="MILL ROAD"),
        make_address_record("AB1 9ZZ", street="MILL ROAD"),
        make_address_record("", street="MILL ROAD"),
        make_address_record("", street="MILL ROAD", town_city="ELSEWHERE"),
        make_address_record(saon=None),
        make_address_record(saon="FLAT 22"),
        make_address_record(paon="1A"),
    ]
    assert resolve_record_addresses(spark, [*NEIGHBOURS, *homes]).select(
        "home_id"
    ).dropna().distinct().count() == len(homes)


def test_incomplete_addresses_are_unresolved(spark):
    resolved_df = resolve_record_addresses(
        spark,
        [
            make_address_record(paon=None),
            make_address_record(paon=" "),
            make_address_record(None, street=None),
        ],
    )
    assert (
        collect_sorted_rows(resolved_df, "home_id", "resolution")
        == [(None, "unresolved")] * 3
    )


def test_resolution_matches_repeat_sales_across_address_variants(spark):
    df = create_df(
        spark,
        [
            make_address_record(price=100),
            make_address_record(
                "ab12cd", "No. 1", "Flt 2", day="2022-01-01", price=150
            ),
        ],
    )
    assert repeat_sale_pairs(clean_sales(df)).isEmpty()
    pairs_df = resolved_sale_pairs(
        clean_sales(with_resolved_homes(df, resolve_addresses(df)))
    )
    assert collect_sorted_rows(pairs_df, "postcode", "paon", "saon", "gain_pct") == [
        ("AB1 2CD", "1", "FLAT 2", 50)
    ]


def test_repeat_sales_match_on_street_without_full_postcode(spark):
    other_street_record = make_record(
        price=7, day="2020-01-01", postcode="AB1", street="HIGH STREET"
    )
    df = create_df(
        spark,
        [
            make_record(price=100, postcode="AB1"),
            other_street_record,
            make_record("id", 150, "2022-01-01", "AB1"),
        ],
    )
    pairs_df = resolved_sale_pairs(
        clean_sales(with_resolved_homes(df, resolve_addresses(df)))
    )
    assert collect_sorted_rows(
        pairs_df, "postcode", "postcode_district", "paon", "gain_pct"
    ) == [(None, "AB1", "1", 50)]


def test_resolution_precision_and_recall_on_synthetic_typos(spark):
    rng = random.Random(8)
    records = []
    for street in range(30):
        for house in range(12):
            home = make_address_record(
                f"AB{street % 3} {street // 3}C{'DE'[house % 2]}",
                str(house),
                None,
                f"MILL {street} ROAD",
            )
            postcode = home["postcode"]
            index = rng.choice([0, 1, 2, 4, 5, 6])
            typos = [
                postcode.lower(),
                postcode[:3],
                postcode[:index] + postcode[index + 1 :],
                f"{postcode[:index]}Q{postcode[index + 1 :]}",
            ]
            misspelt = {
                **home,
                "postcode": rng.choice(typos),
                "street": f"Mill {street} Rd.",
            }
            records += [
                {**row, "transaction_id": f"{street}/{house}"}
                for row in (home, misspelt)
            ]
    resolved_pdf = resolve_record_addresses(spark, records).toPandas()
    assert resolved_pdf.groupby("home_id")["transaction_id"].nunique().max() == 1
    assert (
        resolved_pdf.groupby("transaction_id")["home_id"].nunique() == 1
    ).mean() >= 0.95
