import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starkiln.llm.host_rules import (
    SIGNALS,
    document_verdicts,
    fit_prior,
    extract_host,
    evaluate_quality_rules,
    filter_by_quality_rules,
    text_signals,
)
from starkiln.llm.host_rules_sql import TEXT_SIGNALS
from starkiln.sources.scratch import create_small_df
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words
from tests.support import assert_same_rows, physical_plan, run_sql


def reference_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_implementation(spark):
    fragments = ["a ", "b ", "A ", "ab", "\n", "\r\n", "#", "😀 ", " ", " ", "a b a\n"]
    rows = [
        (seed, "".join(random.Random(seed).choices(fragments, k=seed % 40)))
        for seed in range(400)
    ] + make_edge_case_rows()
    actual = (
        evaluate_quality_rules(documents(spark, rows))
        .select("document.doc_id", *SIGNALS)
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (row[0], *reference_signals(row[1])) for row in rows
    )


def test_reports_violated_rule_name(spark):
    text_by_rule = {
        "too_short": generate_text(1, 49),
        None: generate_text(1, 50),
        "repeated_phrases": f"{generate_text(1, 26)} {generate_text(2, 48)} {generate_text(1, 26)}",
        "symbols": generate_text(1, 60).replace(" ", "# "),
        "repeated_lines": generate_text(1, 90) + "\nmenu" * 5,
    }
    result_df = evaluate_quality_rules(
        documents(spark, list(enumerate(text_by_rule.values())))
    ).orderBy("document")
    assert [row.broken_rule for row in result_df.collect()] == list(text_by_rule)


def test_rejects_host_only_with_sufficient_evidence(spark, like_a_cluster):
    counts_by_host = {"junk": (45, 5), "tiny": (2, 1), None: (30, 1)} | {
        f"fine{n}": (2, 38) for n in range(30)
    }
    rows = [
        (
            doc_id,
            "buy now" if doc_id < n_failing else generate_text(doc_id, 55),
            "en",
            host,
        )
        for host, (n_failing, n_passing) in counts_by_host.items()
        for doc_id in range(n_failing + n_passing)
    ]
    docs_df = documents(spark, rows)
    filtered_df = filter_by_quality_rules(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = {
        host: n_passing
        for host, (_, n_passing) in counts_by_host.items()
        if host != "junk"
    }
    assert Counter(row.source for row in filtered_df.collect()) == expected


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(3)
    doc_counts = rng.integers(1, 60, 5000)
    rows = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
    )
    assert fit_prior(
        create_small_df(spark, rows, "documents bigint, failures bigint")
    ) == pytest.approx((2, 8), rel=0.1)


def test_extracts_host_from_url(spark):
    urls_df = create_small_df(
        spark, [("https://WWW.Example.org/a?b",), ("not a url",), (None,)], "url string"
    )
    assert [row[0] for row in urls_df.select(extract_host("url")).collect()] == [
        "example.org",
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality_rules(documents(spark, [])).count() == 0


def test_signals_match_reference_sql_without_python_udfs(spark, data_dir):
    result_df = document_verdicts(spark, data_dir)
    expected = run_sql(data_dir, TEXT_SIGNALS)
    assert_same_rows(result_df.select(*expected.column_names), expected)
    assert result_df.where("kept AND base_failed").isEmpty()
    signals_df = spark.range(1).select(text_signals(F.col("id").cast("string")))
    assert not any(
        operator in physical_plan(result_df) + physical_plan(signals_df)
        for operator in ("Python", "Arrow", "Pandas")
    )
