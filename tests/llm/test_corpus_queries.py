"""Tests for the built-in queries and the corpus pipeline on sample, edge-case and empty tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from deedbook.llm import queries, statements
from deedbook.llm.byte_bpe import ID_TYPE
from deedbook.llm.corpus import read_documents
from tests.llm.support import (
    make_edge_case_docs,
    with_extra_columns,
    make_corpus,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows

PIECE_COLUMNS = "start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,sequence_id:bigint,offset:bigint"
EXPECTED_COLUMNS = {
    queries.packed_sequences: PIECE_COLUMNS,
    queries.exact_copies: "keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.predicted_languages: "held_out:boolean,lang_pred:string,score:double",
    queries.bpe_round_trip: "n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.repeated_passages: "n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.shuffled_shards: "size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int",
    queries.quality_verdicts: "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.token_counts: "n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.simhash_groups: "fingerprint:string,component_id:bigint",
    queries.secret_findings: "n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    corpus_pipeline.run: PIECE_COLUMNS,
}
DEGENERATE_DOCS = [
    (1, None),
    (2, ""),
    (3, " "),
    (4, "a b"),
    (4, "a b"),
    (5, "A B"),
    (None, None),
]


def store_documents(spark, data_dir, docs) -> str:
    metadata_columns = {
        "lang": when(col("doc_id") % 2 == 0, "xx"),
        "n_chars": length("text").cast("long"),
    }
    with_extra_columns(make_corpus(spark, docs)).withColumns(
        metadata_columns
    ).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, query):
    result_df = query(spark, store_documents(spark, tmp_path, []))
    assert result_df.schema.simpleString().startswith(
        f"struct<doc_id:bigint,{EXPECTED_COLUMNS[query]}"
    )
    assert result_df.collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, statements.EXACT_DUPLICATES_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
    ],
    ids=["exact_copies", "repeated_passages"],
)
def test_queries_match_reference_sql(spark, sample_tables, query, statement):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{sample_tables}/documents.parquet'"
    )
    assert_same_rows(
        map(tuple, query(spark, sample_tables).collect()),
        connection.sql(statement).fetchall(),
    )


def test_predicts_language_of_held_out_documents(spark, sample_tables):
    predictions_df = queries.predicted_languages(spark, sample_tables).join(
        read_documents(spark, sample_tables), "doc_id"
    )
    rows = predictions_df.select("doc_id", "held_out", "lang_pred", "lang").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.99


def test_checksums_match_expected_outputs(spark, tmp_path, library_bpe):
    # This token is a fake test value.
    text = "é Token: 9f3b2c71d04e8a65"
    data_dir = store_documents(spark, tmp_path, [(1, text), (2, None)])

    def sha256(data: bytes = b"") -> str:
        return hashlib.sha256(data).hexdigest()

    ids = np.array(library_bpe.encode(text).ids, ID_TYPE)
    spans = "assign:2:25,hex:9:25"
    assert collect_sorted_rows(queries.bpe_round_trip(spark, data_dir)) == [
        (1, len(ids), sha256(ids.tobytes()), sha256(text.encode())),
        (2, 0, sha256(), sha256()),
    ]
    assert collect_sorted_rows(queries.secret_findings(spark, data_dir)) == [
        (1, 1, 0, 1, sha256(spans.encode()), spans),
        (2, 0, 0, 0, sha256(), ""),
    ]
    sizes = collect_sorted_rows(
        queries.shuffled_shards(spark, data_dir), "doc_id", "size", "text_crc32"
    )
    assert sizes == [(1, len(text.encode()) + 1, zlib.crc32(text.encode())), (2, 1, 0)]


@pytest.mark.parametrize(
    ("stage", "left"),
    [
        (corpus_pipeline.quality_rules, []),
        (corpus_pipeline.exact_dedup, [(2, ""), (3, " "), (4, "a b"), (5, "A B")]),
        (corpus_pipeline.simhash_near_dedup, [(1, None), (4, "a b")]),
        (corpus_pipeline.secret_scans, DEGENERATE_DOCS),
    ],
    ids=["quality_rules", "exact_dedup", "simhash_near_dedup", "secret_scans"],
)
def test_stage_handles_rows_normally_filtered_upstream(spark, tmp_path, stage, left):
    data_dir = store_documents(spark, tmp_path, DEGENERATE_DOCS)
    docs_df = read_documents(spark, data_dir)
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert Counter(collect_sorted_rows(result_df, "doc_id", "text")) == Counter(left)


def test_pipeline_applies_every_stage(spark, tmp_path, library_bpe):
    # This password is a fake test value.
    secret_text = f"{generate_text(20, 60)} password=madeUpForTheTest1"
    near_duplicate_text = generate_text(21, 2000)
    injected_docs = [
        (500, secret_text),
        (501, near_duplicate_text),
        (502, near_duplicate_text.upper()),
        (503, "buy now " * 50),
    ]
    data_dir = store_documents(
        spark, tmp_path, [*make_edge_case_docs(), *injected_docs]
    )
    manifest_df = corpus_pipeline.run_stages(spark, data_dir, f"{data_dir}/out")
    *stage_dfs, _ = (
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == read_documents(spark, data_dir).dtypes for df in stage_dfs)

    accepted_ids, exact_dedup_ids, near_dedup_ids, redacted_ids = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert accepted_ids == Counter(
        [-5, 100, 101, 101, 102, 102, None, None, None, 2**62, 500, 501, 502]
    )
    assert accepted_ids - exact_dedup_ids == Counter([100, 101, None, None])
    assert exact_dedup_ids - near_dedup_ids == Counter([502])
    assert redacted_ids == near_dedup_ids
    redacted_text = secret_text.replace("madeUpForTheTest1", "[SECRET]")
    assert collect_sorted_rows(
        stage_dfs[-1].filter("doc_id = 500"), "text", "n_chars"
    ) == [(redacted_text, len(redacted_text))]

    expected = Counter()
    for doc_id, text in collect_sorted_rows(stage_dfs[-1], "doc_id", "text"):
        ids = np.array([*library_bpe.encode(text).ids, 0], ID_TYPE)
        expected.update(
            (doc_id, start, zlib.crc32(ids[start : start + 1024]))
            for start in range(0, len(ids), 1024)
        )
    assert (
        Counter(collect_sorted_rows(manifest_df, "doc_id", "start", "ids_crc32"))
        == expected
    )


def test_failed_pipeline_resumes_after_completed_stages(spark, tmp_path, monkeypatch):
    data_dir = store_documents(spark, tmp_path, [(i, "text") for i in range(6)])
    output_dir = tmp_path / "out"
    started_stages = []

    def set_filter_stages(**conditions: str) -> None:
        def make_stage(name):
            return name, lambda spark, docs_df, sf_dir: started_stages.append(
                name
            ) or docs_df.filter(conditions[name])

        monkeypatch.setattr(corpus_pipeline, "STAGES", [*map(make_stage, conditions)])

    set_filter_stages(
        first="doc_id > 0", second="assert_true(doc_id < 5, 'stopped') is null"
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_stages(spark, data_dir, str(output_dir))
    assert not (output_dir / "second").exists()

    set_filter_stages(first="doc_id > 0", second="doc_id != 3")
    with pytest.raises(FileExistsError, match="first"):
        corpus_pipeline.run_stages(spark, data_dir, str(output_dir))
    resumed_df = corpus_pipeline.run_stages(
        spark, data_dir, str(output_dir), resume=True
    )
    assert collect_sorted_rows(resumed_df, "doc_id") == [(1,), (2,), (4,), (5,)]

    set_filter_stages(first="true", inserted="true", second="true")
    with pytest.raises(FileExistsError, match="first, second"):
        corpus_pipeline.run_stages(spark, data_dir, str(output_dir), resume=True)
    assert started_stages == ["first", "second", "second"]
