"""Test file readers and writers. All malformed lines, documents and tables here are synthetic."""

import csv
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from deedbook import periods, schemas
from deedbook.operators.cleaning import clean_sales
from deedbook.quality.records import rejected_lines
from deedbook.sources import areas, exports, files, lake, landing, scratch
from deedbook.sources.tables import Table
from deedbook.streaming.ingest import ingest_monthly
from tests.support import (
    csv_line,
    create_df,
    make_record,
    collect_sorted_rows,
    collect_sorted_values,
    write_area_list,
    write_text,
)


def test_csv_reader_parses_by_position_and_tolerates_malformed_fields(spark, tmp_path):
    lines = [
        '"quoted","+5","p, ""q""",""',
        "",
        " \t",
        "fraction,1.5, spaced ,back\\slash",
        "too large,3000000000",
        "#not a comment,POA",
        "wide,7," + ",".join("x" * 20),
    ]
    bronze_df = landing.read_bronze(
        spark, write_text(tmp_path / "part.csv", "\r\n".join(lines))
    )
    assert bronze_df.schema == schemas.RECORD
    assert collect_sorted_rows(
        bronze_df, *schemas.RECORD.names[:4], "record_status"
    ) == [
        ("#not a comment", None, None, None, None),
        ("fraction", None, " spaced ", "back\\slash", None),
        ("quoted", 5, 'p, "q"', None, None),
        ("too large", None, None, None, None),
        ("wide", 7, "x", "x", "x"),
    ]


def test_quarantine_handles_malformed_lines_without_raising(spark):
    valid_line = csv_line(make_record(street="A, B"))
    lines = [
        valid_line,
        valid_line.rpartition(",")[0],
        '"unbalanced,' + valid_line,
        "\x00",
        valid_line + "," * 30_000,
    ]
    lines_df = create_df(
        spark,
        [(line_id, "file", line) for line_id, line in enumerate(lines)],
        schemas.LANDED_LINE,
    )
    reasons = dict(collect_sorted_rows(rejected_lines(lines_df), "line_id", "reason"))
    assert reasons[1] == reasons[3] == "short_line"
    assert not {0, 4} & set(reasons)


def test_million_field_line_loads_in_batch_streaming_and_quarantine(spark, tmp_path):
    record = make_record(street='A, "B"', locality='6" ROAD')
    wide_line = csv_line(record).replace('"6"" ROAD"', '6" ROAD') + "," * 1_100_000
    write_text(
        tmp_path / "landing" / "monthly" / "2026-01" / "pp-2026-01.csv",
        f'{wide_line}\n"a" "b,"{"," * 50_000}',
    )
    landing_dir = str(tmp_path / "landing")
    streamed_df = ingest_monthly(spark, landing_dir, str(tmp_path / "bronze")).read()
    for bronze_df in (landing.read_bronze(spark, landing_dir), streamed_df):
        assert bronze_df.count() == 2
        assert tuple(record.values()) in collect_sorted_rows(
            bronze_df, *schemas.RECORD.names
        )
    assert collect_sorted_values(
        rejected_lines(landing.read_lines(spark, landing_dir)), "reason"
    ) == ["short_line"]


def test_every_line_is_either_accepted_or_quarantined(spark, tmp_path):
    line_template = csv_line(
        make_record("{}", paon="{}", street="{}"), csv.QUOTE_MINIMAL
    )
    field_values = [
        '12" HOUSE',
        '6" ROAD',
        '"A, B"',
        '"A" B',
        '"A" "B,C"',
        '"OPEN',
        '""',
        '"A""',
        ' "A,B"',
        "A,B",
    ]
    lines = [
        line_template.format(i, *pair)
        for i, pair in enumerate(product(field_values, repeat=2))
    ]
    write_text(tmp_path / "part.csv", "\n".join(lines))
    valid_ids = collect_sorted_values(
        clean_sales(landing.read_bronze(spark, str(tmp_path))), "transaction_id"
    )
    rejected_ids = collect_sorted_values(
        rejected_lines(landing.read_lines(spark, str(tmp_path))), "transaction_id"
    )
    assert "1" in valid_ids
    assert sorted(map(int, valid_ids + rejected_ids)) == list(range(len(lines)))


def test_restore_landing_prevents_path_traversal(spark, tmp_path):
    paths = [
        "historical/pp-2020.csv",
        "historical/../../escaped.csv",
        "/historical/absolute.csv",
        "other/file.csv",
    ]
    lines_df = create_df(
        spark,
        [(line_id, path, path) for line_id, path in enumerate(paths)],
        schemas.LANDED_LINE,
    )
    landing.restore_landing(lines_df, str(tmp_path / "landing"))
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]
    assert (
        collect_sorted_values(
            landing.read_bronze(spark, str(tmp_path / "landing")), "transaction_id"
        )
        == paths[:1]
    )


def test_area_document_must_be_single_valid_json_object(spark):
    valid_body = '{"areas": [{"town": "Oakham"}]}'
    invalid_bodies = [
        valid_body + " x",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
        valid_body + "]",
        f"[{valid_body}]",
        valid_body[:-1],
        valid_body.replace('"', "'"),
        '{"areas": [{"latitude": NaN}]}',
        '{"areas": [{},]}',
        "null",
        "",
    ]
    documents = create_df(
        spark,
        [(body, body) for body in [f"\n {valid_body}\n", *invalid_bodies]],
        schemas.TEXT_FILE,
    )
    assert collect_sorted_values(
        areas.parse_area_documents(documents).filter("is_readable"), "file_name"
    ) == [f"\n {valid_body}\n"]
    assert areas.flatten_areas(documents).count() == 1


def test_area_list_round_trips(spark, tmp_path):
    areas_df = areas.read_areas(spark, write_area_list(tmp_path / "by hand.json"))
    areas.write_areas(areas_df, str(tmp_path / "published.json"))
    assert areas_df.count() == 2
    assert collect_sorted_rows(
        areas.read_areas(spark, str(tmp_path / "published.json"))
    ) == collect_sorted_rows(areas_df)
    with pytest.raises(FileExistsError):
        areas.write_areas(areas_df, str(tmp_path / "published.json"))


@pytest.mark.parametrize("body", ['{"areas": [', '{"version": "2"}', ""])
def test_read_areas_raises_on_invalid_area_list(spark, tmp_path, body):
    with pytest.raises(ValueError):
        areas.read_areas(spark, write_text(tmp_path / "areas.json", body))


def test_csv_export_round_trips_in_spark_and_python(spark, tmp_path):
    rows = [
        (' a, "b" ', 1 / 3),
        ("two\nlines", 2**31 - 0.5),
        ("\tDÔL\\", None),
        ("#hash", 1e-7),
        (None, 0.0),
    ]
    df = create_df(spark, rows, "county string, median_price double")
    path = exports.export_csv(df, str(tmp_path), "Price by Postcode & Period")
    assert Path(path).name == "price_by_postcode_&_period.csv"
    assert collect_sorted_rows(
        exports.read_export(spark, path, df.schema)
    ) == collect_sorted_rows(df)
    parts = [
        part.read_text(encoding="utf-8").splitlines(keepends=True)
        for part in Path(path).glob("*.csv")
    ]
    assert {row["county"] for part in parts for row in csv.DictReader(part)} == {
        county or "" for county, _ in rows
    }


def test_read_silver_prunes_year_partitions(spark, tmp_path):
    days = ["2018-01-01", "2021-07-19", "2021-07-20", "2022-12-31", "2024-01-01"]
    assert (
        lake.write_silver(
            clean_sales(create_df(spark, [make_record(day, day=day) for day in days])),
            str(tmp_path),
        )
        == 5
    )
    for year in (2018, 2024):
        write_text(tmp_path / f"year={year}" / "damaged.parquet", "not Parquet")
    assert (
        collect_sorted_values(
            lake.read_silver(spark, str(tmp_path), [periods.BNO_ONLY]), "transaction_id"
        )
        == days[2:4]
    )
    assert lake.read_silver(spark, str(tmp_path), []).isEmpty()


def test_read_gold_returns_empty_if_missing_and_raises_if_corrupt(spark, tmp_path):
    missing_df = lake.read_gold(spark, str(tmp_path), schemas.UPLIFT_TABLE)
    assert missing_df.isEmpty()
    assert missing_df.schema == schemas.GOLD[schemas.UPLIFT_TABLE]
    write_text(tmp_path / schemas.UPLIFT_TABLE / "damaged.parquet", "not Parquet")
    with pytest.raises(Py4JJavaError):
        lake.read_gold(spark, str(tmp_path), schemas.UPLIFT_TABLE).count()
    with pytest.raises(ValueError):
        lake.read_gold(spark, str(tmp_path), "unknown")


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    write_text(tmp_path / "neighbour.txt", "stays")
    with files.temporary_folder(spark, str(tmp_path)) as temp_dir:
        files.create_text(spark, f"{temp_dir}/note.txt", "£ goes")
        assert files.read_text(spark, f"{temp_dir}/note.txt") == "£ goes"
    assert files.list_names(spark, str(tmp_path)) == ["neighbour.txt"]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_write_silver_does_not_overwrite_unrelated_files(spark, tmp_path):
    existing_file = write_text(tmp_path / "landing" / "pp-2020.csv", "only copy")
    for invalid_target in (str(tmp_path), existing_file):
        with pytest.raises(FileExistsError):
            lake.write_silver(
                clean_sales(create_df(spark, [make_record()])), invalid_target
            )
    assert Path(existing_file).read_text() == "only copy"


@pytest.mark.parametrize("partition", [None, "year"])
def test_in_place_table_rewrite_writes_each_row_once(
    spark, tmp_path, monkeypatch, partition
):
    df = create_df(spark, [(1, 2020), (2, 2021), (3, 2021)], "price int, year int")
    table = Table(spark, str(tmp_path / "table"), df.schema, partition)
    original_replace = Table.replace
    written_counts = []
    table.replace(df)
    monkeypatch.setattr(
        Table, "replace", lambda *args: written_counts.append(original_replace(*args))
    )
    table.rewrite(table.read().filter("price > 1"))
    assert collect_sorted_rows(table.read()) == [(2, 2021), (3, 2021)]
    assert sum(written_counts) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["table"]
