"""Build packed training sequences from raw documents: filter, deduplicate, redact and pack.

Each stage consumes the full output of the previous one. Outputs are written as Parquet to shared scratch storage and
read back, so losing an executor recomputes at most part of one stage, and an interrupted run can be resumed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from deedbook.llm.corpus import read_documents
from deedbook.llm.exact_dedup import drop_exact_duplicates
from deedbook.llm.quality import drop_rejected
from deedbook.llm.queries import packing_manifest
from deedbook.llm.secret_scan import redact_secrets
from deedbook.llm.simhash import drop_near_duplicates
from deedbook.session import job_session
from deedbook.sources import files
from deedbook.sources.scratch import temporary_workspace, written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including those with null or empty text."""
    return drop_rejected(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, and recompute ``n_chars`` where the text changed."""
    scanned = redact_secrets(docs.select("text", struct("*").alias("doc")))
    doc, text = col("doc"), col("text")
    redacted = doc.withField("text", text)
    if "n_chars" in docs.columns:
        redacted = redacted.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    return scanned.select(
        when(text != doc["text"], redacted).otherwise(doc).alias("doc")
    ).select("doc.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences. Every row gets an EOS token, even if its text is null."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("secret_scans", secret_scans),
    ("packing", packing),
]


def run_stages(
    spark: SparkSession, sf_dir: str, output: str, resume: bool = False
) -> DataFrame:
    """Run the stages on ``documents`` in ``sf_dir``, write each result to ``output/<stage>`` and return the last.

    Each result is moved into place only once fully written. With ``resume``, a run over the same documents skips the
    completed stages. Any other stage result in ``output`` raises FileExistsError before processing starts.
    """
    stage_names = [name for name, _ in STAGES]
    completed = [
        name for name in stage_names if files.exists(spark, f"{output}/{name}")
    ]
    if completed and not (resume and completed == stage_names[: len(completed)]):
        raise FileExistsError(f"{output} already holds {', '.join(completed)}")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if name not in completed:
            with files.temporary_folder(spark, output) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir)
                files.move(spark, staging_dir, f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the packing manifest of the cleaned documents, discarding the intermediate tables."""
    with temporary_workspace(spark) as workspace:
        return written(run_stages(spark, sf_dir, workspace))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder with documents.parquet")
    parser.add_argument("output", help="folder for the result of each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the stages that a stopped run finished",
    )
    arguments = parser.parse_args()
    run_stages(
        job_session("corpus"), arguments.data_dir, arguments.output, arguments.resume
    )
