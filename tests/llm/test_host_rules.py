"""Test quality metrics against a brute-force reference, and host blocking under the empirical Bayes prior."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm import queries
from tallymill.llm.host_rules import (
    METRIC_COLUMNS,
    apply_host_rules,
    extract_host,
    fit_prior,
)
from tests.comparison import assert_meets_specification
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    with_clashing_columns,
)
from tests.tables import make_df, collect_sorted_rows


def make_corpus_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, doc_id="bigint", text="string", source="string")
    )


def make_hosts_df(spark, rows):
    return make_df(spark, rows, documents="bigint", failures="bigint")


def test_metrics_match_brute_force_on_edge_cases_and_random_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "é",
        "#<",
        "\n",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
        "\x1c",
        "\x85",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, "".join(rng.choices(fragments, k=doc_id % 40)))
            for doc_id in range(20, 400)
        ),
    ]
    result = apply_host_rules(make_corpus_df(spark, [(*row, None) for row in rows]))
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in rows
    ]
    assert collect_sorted_rows(result, "doc_id", *METRIC_COLUMNS[:5]) == sort_rows(
        expected
    )
    assert result.filter(
        "kept = base_failed OR host_blocked OR host_failure_rate IS NOT NULL"
    ).isEmpty()


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(num_repeated, num_distinct):
        return " ".join(
            ["same"] * num_repeated + [f"w{i}" for i in range(num_distinct)]
        )

    rows = [
        (1, make_text(0, 49), None),
        (2, make_text(0, 50), None),
        (3, make_text(25, 25), None),
        (4, make_text(26, 25), None),
    ]
    result = apply_host_rules(make_corpus_df(spark, rows))
    assert collect_sorted_rows(result, "doc_id", "base_failed") == [
        (1, True),
        (2, False),
        (3, False),
        (4, True),
    ]


def test_blocks_entire_spam_host_but_shrinks_small_host_toward_prior(either_spark):
    # Generate synthetic spam by inserting symbols between the words of normal text.
    good_text = generate_text(1)
    spam_text = generate_text(2).replace(" ", "$$ ")
    page_counts = {"spam.test": (10, 30), "small.test": (1, 2), "hot.test": (290, 10)}
    page_counts |= {f"h{i}.test": (18, 2) for i in range(30)}
    rows = [
        (1, text, host)
        for host, (num_good, num_spam) in page_counts.items()
        for text in [good_text] * num_good + [spam_text] * num_spam
    ]
    result = apply_host_rules(make_corpus_df(either_spark, rows))
    assert collect_sorted_rows(
        result.filter("NOT kept").groupBy("host", "host_blocked").count()
    ) == [("spam.test", True, 40)]
    rates = dict(result.select("host", "host_failure_rate").distinct().collect())
    assert (
        10 / 300
        < rates["hot.test"]
        < rates["h0.test"]
        < rates["small.test"]
        < 0.5
        < rates["spam.test"]
        < 30 / 40
    )


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 4000)
    mean, strength = fit_prior(
        make_hosts_df(
            spark,
            zip(doc_counts, rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts)))),
        )
    )
    assert (mean, strength) == pytest.approx((0.2, 15), rel=0.1)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], (0, 2)),
        ([(10, 3)], (0.3, 10)),
        ([(5, 0), (7, 0)], (0, 12)),
        ([(1, 0), (1, 1)] * 2, (0.5, 4)),
        ([(9, 0), (9, 9)], (0.5, 2)),
    ],
    ids=["no hosts", "one host", "no failures", "single documents", "opposite hosts"],
)
def test_fit_prior_handles_degenerate_inputs(spark, rows, expected):
    assert fit_prior(make_hosts_df(spark, rows)) == pytest.approx(expected)


def test_extracts_host_from_url(spark):
    expected = {
        "HTTPS://me@WWW.A.test:80/x?y": "a.test",
        " b.test/p@q ": "b.test",
        "web": "web",
        "": None,
        None: None,
    }
    assert (
        dict(
            make_df(spark, zip(expected), url="string")
            .select("url", extract_host(F.col("url")))
            .collect()
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_host_rules(make_corpus_df(spark, [])).isEmpty()


def test_rule_verdicts_query_matches_sql_spec(spark, sample_data):
    assert_meets_specification(
        queries.rule_verdicts(spark, sample_data), "rule_verdicts", sample_data
    )
