"""Monthly drift of columns and words of bad reviews, against reference SQL and hand-written rows."""

from __future__ import annotations

import pytest

from gatehouse.plans import drift, reviews
from gatehouse.sources.tables import ITEMS, PAYMENTS, REVIEWS
from tests.oracle import assert_matches


@pytest.mark.parametrize("job,sql", [
    (drift.run_monthly_drift_report, drift.MONTHLY_DRIFT_REPORT_SQL),
    (reviews.run_bad_review_words, reviews.BAD_REVIEW_WORDS_SQL)], ids=["drift", "words"])
def test_matches_reference(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), sql, odd_dir)


def test_drift_by_hand(spark):
    orders = spark.sql("""SELECT id AS order_id, s AS order_status, CAST(t AS TIMESTAMP_NTZ) AS order_purchase_timestamp
        FROM VALUES ('a', 'x', '2018-01-05'), ('a', 'x', '2018-01-05'), ('b', 'y', '2018-01-31'),
                    ('c', NULL, '2018-02-01'), ('d', 'x', '2018-03-01'), ('e', 'x', NULL) AS v(id, s, t)""")
    payments = spark.createDataFrame(
        [("a", "p", 1, 1.0), ("b", "p", 1, 2.0), ("d", "P", 1, 1.0), ("d", "p", 1, 1.0), ("d", "p", 1, 9.0),
         ("d", "p", 1, None), ("e", "p", 1, 5.0), ("lost", "p", 1, 5.0)],
        "order_id string, payment_type string, payment_installments long, payment_value double")
    items = spark.createDataFrame([], "order_id string, price double, freight_value double")
    scores = spark.createDataFrame([("a", None)], "order_id string, review_score long")
    found = {(r.column_name, r.order_year_month): (r.row_count, round(r.null_share, 6), r.drift)
             for r in drift.monthly_drift(orders, {PAYMENTS: payments, ITEMS: items, REVIEWS: scores}).collect()}
    assert found == {
        ("order_status", "2018-01"): (2, 0.0, None), ("order_status", "2018-02"): (1, 1.0, None),
        ("order_status", "2018-03"): (1, 0.0, 0.5),
        ("payment_type", "2018-01"): (2, 0.0, None), ("payment_type", "2018-03"): (4, 0.0, 0.25),
        ("payment_installments", "2018-01"): (2, 0.0, None), ("payment_installments", "2018-03"): (4, 0.0, 0.0),
        ("payment_value", "2018-01"): (2, 0.0, None), ("payment_value", "2018-03"): (4, 0.25, 0.333333),
        ("review_score", "2018-01"): (1, 1.0, None)}


def test_words_by_hand(spark):
    made = spark.createDataFrame(  # reviews made up for the test
        [("r1", "a", 1, "NÃO", "não-chegou!\nnao"), ("r1", "a", 1, "NÃO", "não-chegou!\nnao"),
         ("r2", "a", 5, None, "chegou2dias"), ("r3", "b", 5, "", None), ("r4", "b", 4, "não", None),
         ("r5", "no lines", 1, "perdido", None)],
        "review_id string, order_id string, review_score long, review_comment_title string, "
        "review_comment_message string")
    items = spark.createDataFrame([("a", "p"), ("a", "p"), ("a", "q"), ("b", "unknown")],
                                  "order_id string, product_id string")
    products = spark.createDataFrame([("p", "toys"), ("q", "toys")],
                                     "product_id string, product_category_name string")
    found = sorted(map(tuple, reviews.bad_review_words(made, items, products).collect()), key=str)
    assert found == sorted([("toys", "nao", 1, 1, 2.0), ("toys", "chegou", 2, 1, 1.0), ("toys", "dias", 1, 0, 0.0),
                            (None, "nao", 1, 0, None)], key=str)
