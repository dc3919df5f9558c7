"""Key checks pass on clean tables and report damaged ones."""

from __future__ import annotations

from ticketlens.operators.quality import check_not_null, check_suite, check_unique


def test_checks_on_damaged_input(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert [tuple(r) for r in check_unique(df, "k").collect()] == [("a", 2)]
    assert check_not_null(df, "k").count() == 2
    clean = spark.createDataFrame([("a",), ("b",)], "k string")
    report = check_suite(
        {"damaged": df, "clean": clean},
        [("damaged", "k", "unique"), ("damaged", "k", "not_null"), ("clean", "k", "unique"), ("clean", "k", "not_null")],
    ).collect()
    assert [(r.model, r.check_name, r.failures, r.passed) for r in report] == [
        ("damaged", "unique", 1, False),
        ("damaged", "not_null", 2, False),
        ("clean", "unique", 0, True),
        ("clean", "not_null", 0, True),
    ]


def test_model_checks_report_and_signal_failure(spark):
    import pytest

    from tests.conftest import data_dir
    from ticketlens.jobs import review
    from ticketlens.operators.quality import ChecksFailed

    report = review.model_key_checks(spark, data_dir("odd")).collect()
    assert len(report) == 10
    assert any(not r.passed for r in report)
    with pytest.raises(ChecksFailed):
        review.model_key_checks(spark, data_dir("odd"), fail=True)
