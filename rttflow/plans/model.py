"""Provider breach-risk model.

A panel of provider-months (providers with at least 100 patients that month
and a region) gets three features per row: the provider's previous panel rate,
the mean of all its earlier panel rates and the log of this month's size. The
label is 1 when the rate is strictly above that month's mean panel rate. The
last month, or a chosen one, is held out; earlier months train an L2-penalized logistic
regression with intercept on standardized features (population deviations,
region indicators included), fitted with MLlib.

Per-provider windows hold one row per month of one provider; the monthly mean
is a grouped aggregate joined back, so no window spans a whole month of
providers. Only region names, scaling statistics and coefficients reach the
driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rttflow.functions.rates import pct, safe_ratio
from rttflow.operators.measures import FactSet, summarize
from rttflow.sources.geography import icb_regions

MIN_PATIENTS = 100
BASE_FEATURES = ["prior_month_breach_rate_pct", "avg_breach_rate_to_date", "log_total_patients"]
REGION_PREFIX = "region_"
KEY = ["provider_code", "period_date"]


def provider_month_panel(fs: FactSet, min_patients: int = MIN_PATIENTS) -> DataFrame:
    """``provider_code, period_date, provider_name, region_name, total_patients, breach_rate_pct``."""
    pm = summarize(fs.measures, ["provider_code", "period_date"]).where(F.col("total_patients") >= min_patients)
    regions = icb_regions(fs.geo)
    prov = fs.providers.select("provider_code", "provider_name", "provider_parent_code")
    prov = prov.join(regions, prov.provider_parent_code == regions.icb_code, "inner").select(
        "provider_code", "provider_name", "region_name"
    )
    return pm.join(prov, "provider_code").select(
        "provider_code",
        "period_date",
        "provider_name",
        "region_name",
        "total_patients",
        pct("breaching_patients", "total_patients").alias("breach_rate_pct"),
    )


def with_features(panel: DataFrame) -> DataFrame:
    """Add the three features and the label to each panel row."""
    w = Window.partitionBy("provider_code").orderBy("period_date")
    monthly_mean = panel.groupBy("period_date").agg(F.avg("breach_rate_pct").alias("_month_mean"))
    # One row per month: bounded, broadcast.
    out = panel.join(F.broadcast(monthly_mean), "period_date")
    return out.select(
        *panel.columns,
        F.lag("breach_rate_pct").over(w).alias("prior_month_breach_rate_pct"),
        F.avg("breach_rate_pct").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("avg_breach_rate_to_date"),
        F.log(F.col("total_patients").cast("double")).alias("log_total_patients"),
        (F.col("breach_rate_pct") > F.col("_month_mean")).cast("int").alias("is_high_risk"),
    )


def model_dataset(panel: DataFrame) -> DataFrame:
    """Panel rows with history: ``provider_code, period_date, region_name``, features, label."""
    f = with_features(panel).where(F.col("prior_month_breach_rate_pct").isNotNull())
    return f.select(*KEY, "region_name", *BASE_FEATURES, "is_high_risk")


def split(rows: DataFrame, holdout: dt.date | None = None) -> DataFrame:
    """Tag rows ``test`` (the ``holdout`` month, by default the last) or ``train`` (earlier months); later rows go."""
    holdout = rows.agg(F.max("period_date")).scalar() if holdout is None else F.lit(holdout)
    return rows.select(
        *rows.columns,
        F.when(F.col("period_date") == holdout, F.lit("test"))
        .when(F.col("period_date") < holdout, F.lit("train"))
        .alias("split"),
    ).where(F.col("split").isNotNull())


def temporal_split(rows: DataFrame, holdout: dt.date | None = None) -> DataFrame:
    """Rows, providers and month range of the train and test parts."""
    s = split(rows, holdout)
    agg = s.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("provider_code").cast("long").alias("providers"),
        F.min("period_date").alias("earliest_month"),
        F.max("period_date").alias("latest_month"),
    )
    both = rows.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    return both.join(agg, "split", "left").select(
        "split",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("providers", F.lit(0)).cast("long").alias("providers"),
        "earliest_month",
        "latest_month",
    )


@dataclass
class Encoded:
    """Train and test rows with one column per feature, ``f0``, ``f1`` and so on in the order of ``features``.

    Feature names hold region names, which may have dots or other marks that
    column names don't take well.
    """

    rows: DataFrame
    features: list[str]

    @property
    def columns(self) -> list[str]:
        return [f"f{i}" for i in range(len(self.features))]

    def long(self, *keys: str, start: int = 0) -> DataFrame:
        """``keys, feature, value``: a row per row and feature, from the feature at ``start`` on."""
        pairs = [
            F.struct(F.lit(name).alias("feature"), F.col(c).alias("value"))
            for name, c in list(zip(self.features, self.columns, strict=True))[start:]
        ]
        none = F.array().cast("array<struct<feature: string, value: double>>")
        return self.rows.select(*keys, F.inline(F.array(*pairs) if pairs else none))


def stored(rows: DataFrame) -> DataFrame:
    """Model rows, one per provider and month, as a checkpoint: the steps after it read them, not the extract lines."""
    from rttflow.warehouse.store import work_root

    work_root(rows.sparkSession)
    return rows.checkpoint(eager=True)


def encode(rows: DataFrame, holdout: dt.date | None = None) -> Encoded:
    """The base features and one 0/1 feature per training region (unseen test regions are all zeros)."""
    s = split(rows, holdout)
    # Regions come from the fixed-size lookup, so this list is small.
    regions = [r[0] for r in s.where("split = 'train'").select("region_name").distinct().orderBy("region_name").collect()]
    values = [F.col(c).cast("double") for c in BASE_FEATURES]
    values += [F.when(F.col("region_name") == F.lit(r), 1.0).otherwise(0.0) for r in regions]
    wide = s.select(*KEY, "split", "is_high_risk", *[v.alias(f"f{i}") for i, v in enumerate(values)])
    return Encoded(wide, BASE_FEATURES + [REGION_PREFIX + r for r in regions])


def region_one_hot(rows: DataFrame, holdout: dt.date | None = None) -> DataFrame:
    """Long form of the region indicators: ``provider_code, period_date, feature, value``."""
    return encode(stored(rows), holdout).long(*KEY, start=len(BASE_FEATURES))


def standardize(enc: Encoded) -> Encoded:
    """Z-score every feature with training means and population deviations.

    A feature with zero training deviation scales to 0. The statistics are one
    aggregate over the train rows.
    """
    stats = [f(c).alias(f"{name}_{c}") for c in enc.columns for name, f in (("mean", F.avg), ("sd", F.stddev_pop))]
    known = enc.rows.where("split = 'train'").agg(*stats).first()

    def scaled(c: str) -> F.Column:
        mean, sd = known[f"mean_{c}"], known[f"sd_{c}"]
        return ((F.col(c) - F.lit(mean)) / F.lit(sd) if sd else F.lit(0.0)).cast("double").alias(c)

    return Encoded(enc.rows.select(*KEY, "split", "is_high_risk", *map(scaled, enc.columns)), enc.features)


def standardize_features(rows: DataFrame, holdout: dt.date | None = None) -> DataFrame:
    """Long form: ``provider_code, period_date, split, feature, value``."""
    return standardize(encode(stored(rows), holdout)).long(*KEY, "split")


@dataclass
class FittedModel:
    features: list[str]
    coefficients: list[float]
    intercept: float
    test: DataFrame  # standardized test rows with their margin
    train_rows: int
    test_rows: int


def fit(rows: DataFrame, max_iter: int = 1000, tol: float = 1e-10, holdout: dt.date | None = None) -> FittedModel:
    """Fit the L2 logistic regression (C = 1, intercept unpenalized) on train rows.

    The objective ``0.5 |w|^2 + sum log(1 + exp(-y (w.x + b)))`` is MLlib's
    ``mean loss + regParam/2 |w|^2`` scaled by ``n``, so ``regParam = 1/n``;
    features are already standardized, so MLlib's own scaling is off.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    scaled = standardize(encode(stored(rows), holdout))
    assembled = VectorAssembler(inputCols=scaled.columns, outputCol="features").transform(scaled.rows)
    train = assembled.where("split = 'train'").withColumn("label", F.col("is_high_risk").cast("double"))
    counts = train.groupBy("label").count().collect()
    n_train = sum(r["count"] for r in counts)
    if n_train == 0:
        raise ValueError("the training set is empty")
    if len(counts) < 2:
        raise ValueError("the training set has a single class; the classifier cannot be fitted")
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=1.0 / n_train,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    model = lr.fit(train)
    coefs = [float(c) for c in model.coefficients.toArray()]
    b = float(model.intercept)
    test = assembled.where("split = 'test'")
    margin = F.lit(b)
    for c, w in zip(scaled.columns, coefs, strict=True):
        margin = margin + F.col(c) * F.lit(w)
    test = test.select(*KEY, "is_high_risk", margin.alias("margin")).checkpoint(eager=True)
    return FittedModel(scaled.features, coefs, b, test, n_train, test.count())


def backtest(rows: DataFrame) -> DataFrame:
    """``holdout_month, train_rows, test_rows, accuracy, precision, recall`` for every month of ``rows`` but the first.

    Each month is predicted by a model fitted to the months before it, with its
    own regions and scaling. The scores are null where those months have only
    one class. The rows are stored once and every fit reads them.
    """
    rows = stored(rows)
    # One entry per month.
    months = {r["period_date"]: r for r in rows.groupBy("period_date").agg(F.count("*").alias("n"), F.sum("is_high_risk").alias("high")).collect()}
    scored = []
    for month in sorted(months)[1:]:
        earlier = [r for m, r in months.items() if m < month]
        n, high = sum(r["n"] for r in earlier), sum(r["high"] for r in earlier)
        scores = [None] * 3
        if 0 < high < n:
            scores = list(risk_model_metrics(risk_model_predict(fit(rows, holdout=month))).first())
        scored.append((month, n, months[month]["n"], *scores))
    schema = "holdout_month date, train_rows bigint, test_rows bigint, accuracy double, precision double, recall double"
    return rows.sparkSession.createDataFrame(scored, schema)


def forecast_rows(panel: DataFrame) -> DataFrame:
    """Model rows whose features were all known a month before, and one for the month after the panel's last.

    The size is that of the provider's previous panel row, where
    ``model_dataset`` takes the month's own. Providers of the last panel month
    get a row for the next month, without a label.
    """
    w = Window.partitionBy("provider_code").orderBy("period_date")
    known = with_features(panel).withColumn("log_total_patients", F.lag("log_total_patients").over(w))
    past = known.where(F.col("prior_month_breach_rate_pct").isNotNull()).select(*KEY, "region_name", *BASE_FEATURES, "is_high_risk")
    last = panel.agg(F.max("period_date").alias("_last"))
    latest = panel.groupBy("provider_code").agg(
        F.max("period_date").alias("_month"),
        F.max_by(F.struct("region_name", "breach_rate_pct", "total_patients"), "period_date").alias("_row"),
        F.avg("breach_rate_pct").alias("avg_breach_rate_to_date"),
    )
    following = latest.join(F.broadcast(last), F.col("_month") == F.col("_last")).select(
        "provider_code",
        F.add_months("_last", 1).alias("period_date"),
        "_row.region_name",
        F.col("_row.breach_rate_pct").alias("prior_month_breach_rate_pct"),
        "avg_breach_rate_to_date",
        F.log(F.col("_row.total_patients").cast("double")).alias("log_total_patients"),
        F.lit(None).cast("int").alias("is_high_risk"),
    )
    return past.unionByName(following)


def forecast(panel: DataFrame) -> DataFrame:
    """``provider_code, forecast_month, probability`` of high risk in the month after the panel's last.

    Raises a ValueError if there is nothing to learn from: no provider with an
    earlier month, or one class only.
    """
    fitted = fit(forecast_rows(stored(panel)))
    return risk_model_predict(fitted).select("provider_code", F.col("period_date").alias("forecast_month"), "probability")


def risk_model_fit(m: FittedModel, spark) -> DataFrame:
    rows = [(f, c) for f, c in zip(m.features, m.coefficients)] + [("intercept", m.intercept)]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def risk_model_coefficients(m: FittedModel, spark) -> DataFrame:
    df = spark.createDataFrame(list(zip(m.features, m.coefficients)), "feature string, coefficient double")
    return df.orderBy(F.abs("coefficient").desc(), "feature")


def risk_model_predict(m: FittedModel) -> DataFrame:
    return m.test.select(
        *KEY,
        "is_high_risk",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))).alias("probability"),
        (F.col("margin") > 0).cast("int").alias("prediction"),
    )


def risk_model_confusion(pred: DataFrame) -> DataFrame:
    """Always four rows: actual x predicted in {0, 1} with counts."""
    spark = pred.sparkSession
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    counts = pred.groupBy(F.col("is_high_risk").alias("actual"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return (
        grid.join(counts, ["actual", "predicted"], "left")
        .select("actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
        .orderBy("actual", "predicted")
    )


def _cells(pred: DataFrame) -> DataFrame:
    a, p = F.col("is_high_risk"), F.col("prediction")
    return pred.agg(
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 0) & (p == 0)).alias("tn"),
    )


def risk_model_metrics(pred: DataFrame) -> DataFrame:
    """Accuracy, and precision and recall of class 1 (0 for an empty denominator)."""
    c = _cells(pred)
    return c.select(
        safe_ratio(F.col("tp") + F.col("tn"), F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")).alias("accuracy"),
        safe_ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
        safe_ratio("tp", F.col("tp") + F.col("fn")).alias("recall"),
    )


def risk_model_class_report(pred: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted means."""
    c = _cells(pred)
    p1 = safe_ratio("tp", F.col("tp") + F.col("fp"))
    r1 = safe_ratio("tp", F.col("tp") + F.col("fn"))
    p0 = safe_ratio("tn", F.col("tn") + F.col("fn"))
    r0 = safe_ratio("tn", F.col("tn") + F.col("fp"))

    def f1(p, r):
        return safe_ratio(F.lit(2.0) * p * r, p + r)

    s1 = (F.col("tp") + F.col("fn")).cast("long")
    s0 = (F.col("tn") + F.col("fp")).cast("long")
    n = s0 + s1
    rows = F.array(
        F.struct(F.lit("0").alias("label"), p0.alias("precision"), r0.alias("recall"), f1(p0, r0).alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("label"), p1.alias("precision"), r1.alias("recall"), f1(p1, r1).alias("f1"), s1.alias("support")),
        F.struct(
            F.lit("macro avg").alias("label"),
            ((p0 + p1) / 2).alias("precision"),
            ((r0 + r1) / 2).alias("recall"),
            ((f1(p0, r0) + f1(p1, r1)) / 2).alias("f1"),
            n.alias("support"),
        ),
        F.struct(
            F.lit("weighted avg").alias("label"),
            safe_ratio(p0 * s0 + p1 * s1, n).alias("precision"),
            safe_ratio(r0 * s0 + r1 * s1, n).alias("recall"),
            safe_ratio(f1(p0, r0) * s0 + f1(p1, r1) * s1, n).alias("f1"),
            n.alias("support"),
        ),
    )
    return c.select(F.inline(rows))
