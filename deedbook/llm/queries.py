"""Queries that run each corpus operator on a directory's full ``documents`` table, with digests for long outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from deedbook.llm import quality
from deedbook.llm.byte_bpe import ID_TYPE, ByteBpe, decode_ids, encode_texts
from deedbook.llm.corpus import read_documents, text_or_empty, tokenizer_file
from deedbook.llm.exact_dedup import mark_exact_duplicates
from deedbook.llm.language import fit_language_model, identify_languages
from deedbook.llm.packing import split_into_chunks, pack_chunks
from deedbook.llm.secret_scan import PATTERNS, scan_secrets
from deedbook.llm.sharding import write_shards
from deedbook.llm.simhash import near_duplicate_groups
from deedbook.llm.substring_dedup import remove_repeated_passages
from deedbook.llm.token_counts import PieceBpe, count_tokens
from deedbook.sources.scratch import new_workspace

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"
SHARDS = 8
CONTEXT_TOKENS = 4096


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    chunks = split_into_chunks(
        encode_texts(docs, ByteBpe.from_file(tokenizer_file(BYTE_BPE_FILE)))
    )
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the packing manifest for all documents."""
    return packing_manifest(read_documents(spark, sf_dir))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the retained document."""
    docs = read_documents(spark, sf_dir).select(
        "doc_id", "text", sha2(text_or_empty(), 256).alias("text_sha256")
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the ids from training."""
    docs = read_documents(spark, sf_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded text."""
    tokenizer = ByteBpe.from_file(tokenizer_file(BYTE_BPE_FILE))
    return decode_ids(
        encode_texts(read_documents(spark, sf_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        expr(f"length(ids) div {ID_TYPE.itemsize}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows; return each document's removed word count and a digest of the rest."""
    irregular_whitespace = r"\s(?:\s+|(?<! ))"
    normalized_text = trim(regexp_replace("text", irregular_whitespace, " "))
    deduplicated = remove_repeated_passages(read_documents(spark, sf_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write eight shuffled shards with equal row counts, and read back each document's position from the files."""
    return write_shards(
        read_documents(spark, sf_dir), new_workspace(spark), SHARDS
    ).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the standard policy."""
    results = quality.apply_policy(
        quality.write_quality_metrics(read_documents(spark, sf_dir))
    )
    results = results.withColumn("base_failed", ~quality.BASE.accepts())
    leading_columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    return results.select(
        *leading_columns,
        *(name for name in results.columns if name not in leading_columns),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag those exceeding a 4,096-token context window."""
    counts = count_tokens(
        read_documents(spark, sf_dir),
        PieceBpe.from_file(tokenizer_file(PIECE_BPE_FILE)),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets; return counts and a digest of pattern matches, plus a list of all findings."""
    kinds = [pattern.kind for pattern in PATTERNS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
