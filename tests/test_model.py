"""Risk model: features, labels and the fit against an independent solver.

The panel is built in the test from made-up providers so that the expected
features can be written down directly.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rttflow.plans import model


def panel(spark, n_providers=40, months=5, seed=7):
    rnd = random.Random(seed)
    rows = []
    for p in range(n_providers):
        region = ["North", "South", "East"][p % 3]
        base = rnd.uniform(20, 60)
        for m in range(months):
            if rnd.random() < 0.1:
                continue  # a skipped month is bridged by the lag
            rows.append((f"P{p:03d}", dt.date(2026, m + 1, 1), f"Provider {p}", region,
                         rnd.randint(100, 5000), base + rnd.gauss(0, 5)))
    return spark.createDataFrame(
        rows,
        "provider_code string, period_date date, provider_name string, region_name string, "
        "total_patients long, breach_rate_pct double",
    )


def test_features_and_label(spark):
    rows = [
        ("A", dt.date(2026, 1, 1), "a", "North", 100, 10.0),
        ("A", dt.date(2026, 3, 1), "a", "North", 200, 30.0),
        ("A", dt.date(2026, 4, 1), "a", "North", 400, 20.0),
        ("B", dt.date(2026, 1, 1), "b", "South", 100, 30.0),
        ("B", dt.date(2026, 3, 1), "b", "South", 100, 30.0),
    ]
    p = spark.createDataFrame(rows, "provider_code string, period_date date, provider_name string, region_name string, total_patients long, breach_rate_pct double")
    got = {(r.provider_code, r.period_date.month): r for r in model.with_features(p).collect()}
    a4 = got[("A", 4)]
    assert a4.prior_month_breach_rate_pct == 30.0
    assert a4.avg_breach_rate_to_date == 20.0
    assert math.isclose(a4.log_total_patients, math.log(400))
    assert got[("A", 1)].is_high_risk == 0 and got[("B", 1)].is_high_risk == 1
    assert got[("A", 3)].is_high_risk == 0 and got[("B", 3)].is_high_risk == 0  # equal to the mean is 0
    assert got[("A", 1)].prior_month_breach_rate_pct is None


def newton_solution(x: np.ndarray, y01: np.ndarray) -> np.ndarray:
    """Minimize 0.5|w|^2 + sum log(1 + exp(-y(w.x + b))) by Newton's method (b unpenalized)."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    y = np.where(y01 == 1, 1.0, -1.0)
    theta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(100):
        z = xa @ theta
        s = 1.0 / (1.0 + np.exp(y * z))
        grad = reg @ theta - xa.T @ (y * s)
        h = reg + xa.T @ (xa * (s * (1 - s))[:, None])
        step = np.linalg.solve(h, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return theta


def test_fit_matches_newton_solver(spark):
    p = panel(spark)
    rows = model.model_dataset(p)
    fitted = model.fit(rows)
    scaled = model.standardize(model.encode(rows))
    assert scaled.features == fitted.features
    train = scaled.rows.where("split = 'train'").orderBy("provider_code", "period_date").collect()
    x = np.array([[r[c] for c in scaled.columns] for r in train], dtype=float)
    y = np.array([r.is_high_risk for r in train])
    theta = newton_solution(x, y)
    got = np.array(fitted.coefficients + [fitted.intercept])
    assert np.allclose(got, theta, rtol=1e-4, atol=1e-6)


def test_standardized_constant_feature_is_zero_and_unseen_region_all_zero(spark):
    rows = [
        ("A", dt.date(2026, 1, 1), "North", 10.0, 10.0, 5.0, 0),
        ("B", dt.date(2026, 1, 1), "North", 20.0, 20.0, 5.0, 1),
        ("C", dt.date(2026, 2, 1), "West", 30.0, 30.0, 5.0, 1),
    ]
    df = spark.createDataFrame(rows, "provider_code string, period_date date, region_name string, prior_month_breach_rate_pct double, avg_breach_rate_to_date double, log_total_patients double, is_high_risk int")
    long = {(r.provider_code, r.feature): r.value for r in model.standardize_features(df).collect()}
    assert long[("A", "log_total_patients")] == 0.0
    assert long[("C", "region_North")] == 0.0  # West is unseen in training
    assert long[("A", "prior_month_breach_rate_pct")] == pytest.approx(-1.0)


def test_one_class_training_fails_clearly(spark):
    rows = [
        ("A", dt.date(2026, 1, 1), "North", 10.0, 10.0, 5.0, 0),
        ("B", dt.date(2026, 1, 1), "North", 20.0, 20.0, 6.0, 0),
        ("C", dt.date(2026, 2, 1), "North", 30.0, 30.0, 5.0, 1),
    ]
    df = spark.createDataFrame(rows, "provider_code string, period_date date, region_name string, prior_month_breach_rate_pct double, avg_breach_rate_to_date double, log_total_patients double, is_high_risk int")
    with pytest.raises(ValueError, match="single class"):
        model.fit(df)


MODEL_ROWS = "provider_code string, period_date date, region_name string, prior_month_breach_rate_pct double, avg_breach_rate_to_date double, log_total_patients double, is_high_risk int"


def test_region_with_a_dot_and_a_chosen_holdout_month(spark):
    """Made-up rows: February is held out, so March is left out and trains nothing."""
    rows = [
        ("A", dt.date(2026, 1, 1), "St. North", 10.0, 10.0, 5.0, 0),
        ("B", dt.date(2026, 1, 1), "South", 20.0, 20.0, 6.0, 1),
        ("C", dt.date(2026, 2, 1), "St. North", 30.0, 30.0, 5.0, 1),
        ("D", dt.date(2026, 3, 1), "East", 30.0, 30.0, 5.0, 1),
    ]
    df = spark.createDataFrame(rows, MODEL_ROWS)
    fitted = model.fit(df, holdout=dt.date(2026, 2, 1))
    assert fitted.features[3:] == ["region_South", "region_St. North"]
    assert (fitted.train_rows, fitted.test_rows) == (2, 1)
    hot = {(r.provider_code, r.feature): r.value for r in model.region_one_hot(df, dt.date(2026, 2, 1)).collect()}
    assert hot == {
        ("A", "region_South"): 0.0, ("A", "region_St. North"): 1.0,
        ("B", "region_South"): 1.0, ("B", "region_St. North"): 0.0,
        ("C", "region_South"): 0.0, ("C", "region_St. North"): 1.0,
    }
    parts = {r.split: (r.rows, r.latest_month) for r in model.temporal_split(df, dt.date(2026, 2, 1)).collect()}
    assert parts == {"train": (2, dt.date(2026, 1, 1)), "test": (1, dt.date(2026, 2, 1))}


def test_scores_of_predictions_worked_out_by_hand(spark):
    """Four made-up test rows: margins 2, -1, 1 and -3 for labels 1, 1, 0 and 0."""
    day = dt.date(2026, 2, 1)
    test = spark.createDataFrame(
        [("A", day, 1, 2.0), ("B", day, 1, -1.0), ("C", day, 0, 1.0), ("D", day, 0, -3.0), ("E", day, 0, 0.0)],
        "provider_code string, period_date date, is_high_risk int, margin double",
    )
    fitted = model.FittedModel(["a", "b", "c"], [0.5, -2.0, 0.5], 0.1, test, 9, 5)
    pred = model.risk_model_predict(fitted)
    found = {r.provider_code: (round(r.probability, 4), r.prediction) for r in pred.collect()}
    assert found == {"A": (0.8808, 1), "B": (0.2689, 0), "C": (0.7311, 1), "D": (0.0474, 0), "E": (0.5, 0)}
    assert [tuple(r) for r in model.risk_model_confusion(pred).collect()] == [(0, 0, 2), (0, 1, 1), (1, 0, 1), (1, 1, 1)]
    assert tuple(model.risk_model_metrics(pred).first()) == pytest.approx((0.6, 0.5, 0.5))
    report = {r.label: (r.precision, r.recall, r.support) for r in model.risk_model_class_report(pred).collect()}
    assert report["0"] == pytest.approx((2 / 3, 2 / 3, 3)) and report["1"] == pytest.approx((0.5, 0.5, 2))
    assert report["weighted avg"] == pytest.approx((0.6, 0.6, 5))
    assert [r.feature for r in model.risk_model_coefficients(fitted, spark).collect()] == ["b", "a", "c"]
