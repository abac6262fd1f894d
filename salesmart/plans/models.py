"""Learned customer models and forecasts: churn propensity, RFM segments and
monthly revenue forecasts per category.

Features are aggregated per customer with DataFrame operators and models are
fitted with Spark ML, so training is distributed.  The forecast fits one small
model per category series (at most ``history`` monthly points each) with numpy
inside ``applyInPandas``; Spark distributes the categories.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import month_start

CHURN_CUTOFF = dt.date(2025, 7, 1)
FEATURES = ["log_recency", "log_frequency", "log_monetary", "log_tenure", "active_months_6m",
            "lines_6m_share"]


def _add_months(d: dt.date, months: int) -> dt.date:
    m = d.month - 1 + months
    return dt.date(d.year + m // 12, m % 12 + 1, 1)


def customer_features(fact: DataFrame, cutoff: dt.date) -> DataFrame:
    """Purchase-history features of each customer from dated lines before ``cutoff``."""
    recent_from = _add_months(cutoff.replace(day=1), -6)
    before = fact.where(F.col("customer_key").isNotNull() & (F.col("order_date") < F.lit(cutoff)))
    agg = before.groupBy("customer_key").agg(
        F.max("order_date").alias("_last"), F.min("order_date").alias("_first"),
        F.count_distinct("order_number").alias("_orders"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("_spend"),
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col("order_date") >= F.lit(recent_from)).alias("_recent_lines"),
        F.count_distinct(F.when(F.col("order_date") >= F.lit(recent_from),
                                month_start("order_date"))).alias("active_months_6m"))
    return agg.select(
        "customer_key",
        F.log1p(F.datediff(F.lit(cutoff), "_last")).alias("log_recency"),
        F.log1p("_orders").alias("log_frequency"),
        F.log1p(F.greatest(F.col("_spend"), F.lit(0))).alias("log_monetary"),
        F.log1p(F.datediff(F.lit(cutoff), "_first")).alias("log_tenure"),
        F.col("active_months_6m").cast("double"),
        (F.col("_recent_lines") / F.col("_lines")).alias("lines_6m_share"))


def _bought_between(fact: DataFrame, start: dt.date, end: dt.date | None) -> DataFrame:
    cond = F.col("customer_key").isNotNull() & (F.col("order_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("order_date") < F.lit(end))
    return fact.where(cond).select("customer_key").distinct().withColumn("_bought", F.lit(True))


def _labelled(fact: DataFrame, cutoff: dt.date, end: dt.date | None) -> DataFrame:
    feats = customer_features(fact, cutoff)
    bought = _bought_between(fact, cutoff, end)
    return feats.join(bought, "customer_key", "left") \
                .withColumn("churned", F.col("_bought").isNull()).drop("_bought")


def churn_propensity(fact: DataFrame, cutoff: dt.date = CHURN_CUTOFF, horizon_months: int = 6) -> DataFrame:
    """Each customer's probability of buying nothing from ``cutoff`` on.

    A logistic regression is trained on the same question asked
    ``horizon_months`` earlier (features before that date, label from the
    window up to ``cutoff``), so training only uses lines before the cutoff,
    and is then applied to features as of the cutoff.
    """
    train_cutoff = _add_months(cutoff.replace(day=1), -horizon_months)
    train = _labelled(fact, train_cutoff, cutoff).withColumn("label", F.col("churned").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    model = pipeline.fit(train)
    scored = model.transform(_labelled(fact, cutoff, None))
    return scored.select("customer_key", "churned",
                         vector_to_array("probability")[1].alias("churn_score"))


def customer_segments(rfm: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means segments on standardised log recency, frequency and monetary value."""
    feats = rfm.select("customer_key", "recency_days", "frequency", "monetary",
                       F.log1p("recency_days").alias("_r"), F.log1p("frequency").alias("_f"),
                       F.log1p(F.greatest("monetary", F.lit(0))).alias("_m"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=40)])
    model = pipeline.fit(feats)
    return model.transform(feats).select("customer_key", F.col("segment").cast("int"),
                                         "recency_days", "frequency", "monetary")


FORECAST_SCHEMA = "category string, month date, forecast_revenue double"


def _forecast_series(horizon: int, last: int):
    """The per-category fit up to month number ``last``.  It refers to nothing but
    numpy, pandas and datetime, so it ships to Python workers by value and needs no
    library installed there."""
    def design(t: np.ndarray) -> np.ndarray:
        month_of_year = ((t - 1) % 12).astype(int)
        return np.column_stack([np.ones(len(t)), (t - last) / 12] + [(month_of_year == m).astype(float) for m in range(1, 12)])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        months = pd.to_datetime(pdf["month"])
        t = (months.dt.year * 12 + months.dt.month).to_numpy()
        series = pd.Series(0.0, index=np.arange(t.min(), last + 1))
        series.loc[t] = pdf["revenue"].to_numpy(dtype=float)
        steps, values = series.index.to_numpy(), np.log1p(np.maximum(series.to_numpy(), 0))
        weight = 0.5 ** ((last - steps) / 24)
        ridge = np.diag([0.0, 0.1] + [0.1] * 11)
        x = design(steps) * weight[:, None]
        coef = np.linalg.lstsq(np.vstack([x, ridge]), np.append(values * weight, np.zeros(13)), rcond=None)[0]
        level = np.mean((values - design(steps) @ coef)[-2:])
        future = np.arange(last + 1, last + 1 + horizon)
        forecast = np.maximum(np.expm1(design(future) @ coef + level), 0.0)
        years, mons = ((future - 1) // 12).astype(int), ((future - 1) % 12 + 1).astype(int)
        return pd.DataFrame({"category": pdf["category"].iloc[0],
                             "month": [dt.date(a, b, 1) for a, b in zip(years, mons)],
                             "forecast_revenue": forecast})
    return fit


def revenue_forecast(monthly_by_category: DataFrame, horizon: int = 6) -> DataFrame:
    """Revenue per category for the ``horizon`` months after the last month of the data.

    A log-linear trend with month-of-year effects is fitted to all months, recent ones
    weighing more, and shifted to the level of the last two.  Months without sales count
    as 0, also for a category whose sales have stopped.
    """
    series = monthly_by_category.select(F.coalesce("category", F.lit("N/A")).alias("category"),
                                        "month", F.coalesce("revenue", F.lit(0)).alias("revenue")).where("month is not null")
    series = series.groupBy("category", "month").agg(F.sum("revenue").alias("revenue"))
    last = series.agg(F.max(F.year("month") * 12 + F.month("month"))).first()[0] or 0
    return series.groupBy("category").applyInPandas(_forecast_series(horizon, last), FORECAST_SCHEMA)
