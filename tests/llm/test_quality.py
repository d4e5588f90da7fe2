from collections import Counter

from deedbook.llm import quality
from tests.llm.support import (
    make_edge_case_docs,
    with_extra_columns,
    make_corpus,
    generate_text,
    words_of,
)
from tests.support import get_physical_plan, collect_sorted_rows, collect_sorted_values

# Synthetic low-quality texts, each designed to fail exactly one rule.
LOW_QUALITY_TEXTS = {
    "few_words": generate_text(1, 49),
    "repeated_words": " ".join(words_of(generate_text(2, 30)) * 2),
    "short_words": " ".join(map(chr, range(0x4E00, 0x4E50))),
    "long_words": " ".join(
        word + "abcdefghijkl" for word in words_of(generate_text(3, 60))
    ),
    "symbols": generate_text(4, 60).replace(" ", "## "),
    "duplicate_lines": "".join(
        f"{generate_text(line, 3)}\nMenu\n" for line in range(30)
    ),
    "few_letters": " ".join(
        f"{word} {100 + index}"
        for index, word in enumerate(words_of(generate_text(5, 60)))
    ),
    "bullet_lines": "".join(
        f"• {' '.join(words_of(generate_text(line, 9)))}\n" for line in range(10)
    ),
    "ellipsis_lines": generate_text(6, 200).replace("\n", "... \n"),
}
CLEAN_TEXTS = [generate_text(10, 50), generate_text(11, 3000)]


def compute_expected_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    num_non_alpha_words = sum(not any(map(str.isalpha, word)) for word in words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        num_non_alpha_words,
        len(lines),
    )


def mixed_quality_corpus(spark):
    return make_corpus(spark, enumerate([*LOW_QUALITY_TEXTS.values(), *CLEAN_TEXTS]))


def test_metrics_match_brute_force(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        "a a a",
        "a a a a",
        "a b c a b c d",
        "x\nx\n\n\n \n \nx \nx\r\nx",
        "1a 22 b3 -",
    ]
    docs = [*make_edge_case_docs(), *enumerate(texts)]
    metrics_df = quality.write_quality_metrics(
        with_extra_columns(make_corpus(spark, docs))
    )
    assert Counter(collect_sorted_rows(metrics_df, *metrics_df.columns[:8])) == Counter(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in docs
    )


def test_each_rule_sets_its_bit_and_policies_use_only_stored_metrics(spark, tmp_path):
    quality.write_quality_metrics(mixed_quality_corpus(spark), str(tmp_path / "ledger"))
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))
    assert collect_sorted_rows(metrics_df, "doc_id", "failed_rules") == list(
        enumerate([*map(quality.rule_bit, LOW_QUALITY_TEXTS), 0, 0])
    )
    for policy in quality.POLICIES:
        rejected_ids = collect_sorted_values(
            quality.apply_policy(metrics_df, policy).filter("not kept"), "doc_id"
        )
        assert sorted(
            list(LOW_QUALITY_TEXTS)[doc_id] for doc_id in rejected_ids
        ) == sorted(policy.rules)


def test_ablation_reports_impact_of_each_rule(spark):
    few_words_bit = quality.rule_bit("few_words")
    symbols_bit = quality.rule_bit("symbols")
    metrics_df = spark.createDataFrame(
        zip(
            [0, 0, few_words_bit, few_words_bit | symbols_bit, symbols_bit, symbols_bit]
        ),
        "failed_rules long",
    )
    ablation = {row[:2]: row[2:] for row in quality.rule_ablation(metrics_df).collect()}
    assert ablation["base-1", "few_words"] == (2, 4, 6, symbols_bit)
    assert ablation["standard-1", "few_words"] == (2, 2, 3, symbols_bit)
    assert ablation["standard-1", "symbols"] == (3, 2, 4, few_words_bit)
    assert ablation["standard-1", "long_words"] == (0, 2, 2, 0)


def test_filtering_preserves_schema_and_processes_each_text_once(spark):
    docs_df = with_extra_columns(mixed_quality_corpus(spark))
    filtered_df = quality.drop_rejected(docs_df, quality.PROSE)
    assert filtered_df.dtypes == docs_df.dtypes
    plan = get_physical_plan(filtered_df)
    assert "Python" not in plan
    assert plan.count("xxhash64") == 1
    assert collect_sorted_values(filtered_df, "text") == sorted(CLEAN_TEXTS)
