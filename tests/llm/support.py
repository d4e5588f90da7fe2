"""Helpers for building small test corpora. All text is synthetic, including anything that looks like a secret."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

Doc = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r",
    "one",
    "Two words",
    "  leading and trailing  ",
    "it's we'll 'd 'LL don't''s '",
    "tab\tvertical\x0bfeed\x0cnul\x00 separator\x1c next\x85line",
    "no\u00a0break\u2003em\u3000wide  \u2003 x",
    "ÉCOLE İstanbul straße ﬁn e\u0301 \ufeffmark",
    "漢字かな交じり文 한국어 עברית 😀👩\u200d👩\u200d👧 𝒜",
    "<|endoftext|> <s>a</s><unk><0x41> x<|endoftext|><|endoftext|>  <|endoftext",
    "▁ marks ▁▁ and" + " " * 37 + "runs",
    "12 345.678 ½ ٣ #*$%&|<>",
]

# Names that collide with intermediate or output columns, or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row twin count fingerprint group bucket label mask anchor start length ids words lane rank doc first".split(),
    *(
        "failed_rules",
        "language",
        "_salt",
        "_right_doc_id",
        "Kept",
        "with.dot",
        "back`tick",
    ),
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ne", "ru", "sha", "te", "vo"),
) -> str:
    """Generate text from random syllables, averaging about 12 words per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + ("\n" if rng.random() < 0.08 else " ") for word in words
    ).rstrip()


def make_edge_case_docs() -> list[Doc]:
    """Return documents covering edge-case, long and duplicate texts, null and reused IDs, and duplicate rows."""
    duplicate_text = generate_text(1, 80)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, generate_text(2, 30_000)),
        (100, duplicate_text),
        (101, duplicate_text),
        (101, duplicate_text),
        (102, generate_text(3, 70)),
        (102, generate_text(4, 70)),
        (None, duplicate_text),
        (None, generate_text(5, 60)),
        (None, generate_text(5, 60)),
        (None, None),
        (2**62, generate_text(6, 55)),
    ]


def make_corpus(
    spark: SparkSession, docs: Iterable[Doc], num_partitions: int = 3
) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in docs], schema
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_extra_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, a map column and an all-null column."""
    conflicting_columns = (
        lit(index).alias(name) for index, name in enumerate(CONFLICTING_COLUMN_NAMES)
    )
    return docs_df.select(
        *conflicting_columns,
        "*",
        expr("map('a', 1) as tags"),
        lit(None).cast("string").alias("source"),
    )
