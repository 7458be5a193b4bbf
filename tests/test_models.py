"""Held-out quality of the two learned forecasts on the sf0.01 extract."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from timbertrace.operators import models
from timbertrace.plans import facts
from timbertrace.sources.tables import load_sources


def _lines(spark, medium):
    return facts.purchase_order_lines(load_sources(spark, medium))


def test_late_arrival_risk_ranks_holdout_lines(spark, medium):
    lines = _lines(spark, medium)
    scored = models.late_arrival_risk(lines)
    assert scored.filter((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
    labels = (lines.filter(F.col("days_first_arrival_vs_due").isNotNull())
              .select("order_line_id",
                      (F.col("days_first_arrival_vs_due") > 0).cast("double").alias("label"))
              .dropDuplicates(["order_line_id"]))
    holdout = scored.filter("holdout").join(labels, "order_line_id")
    assert holdout.count() == labels.filter(F.col("order_line_id") % 5 == 0).count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability",
                                        labelCol="label").evaluate(holdout)
    assert auc >= 0.60


def test_lead_time_beats_the_median(spark, medium):
    lines = _lines(spark, medium)
    target = (lines.select("order_line_id",
                           F.datediff("first_arrival_date", "contract_sent_date").alias("y"))
              .dropDuplicates(["order_line_id"]).filter(F.col("y").isNotNull()))
    median = target.filter(F.col("order_line_id") % 5 != 0).agg(F.percentile("y", 0.5)).first()[0]
    holdout = models.lead_time_forecast(lines).filter("holdout").join(target, "order_line_id")
    errors = holdout.agg(F.avg(F.abs(F.col("predicted_days") - F.col("y"))).alias("model"),
                         F.avg(F.abs(F.lit(median) - F.col("y"))).alias("median")).first()
    assert errors["model"] <= 0.8 * errors["median"]


class Fitted(Exception):
    pass


@pytest.mark.parametrize("job, estimator", [("late_arrival_risk", "GBTClassifier"), ("lead_time_forecast", "GBTRegressor")])
def test_features_are_no_wider_with_more_suppliers(spark, small, monkeypatch, job, estimator):
    widths = []

    def fit(self, rows, params=None):
        widths.append(len(rows.first()["features"]))
        raise Fitted

    monkeypatch.setattr(getattr(models, estimator), "fit", fit)
    lines = _lines(spark, small)
    for suppliers in (1, 1000):
        with pytest.raises(Fitted):
            getattr(models, job)(lines.withColumn("supplier_id", F.col("order_line_id") % suppliers))
    assert widths[0] == widths[1]


@pytest.mark.parametrize("job, estimator", [("late_arrival_risk", "GBTClassifier"), ("lead_time_forecast", "GBTRegressor")])
def test_more_lines_are_fitted_in_more_parts(spark, small, monkeypatch, job, estimator):
    parts = []

    def fit(self, rows, params=None):
        parts.append((rows.count(), rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]))
        raise Fitted

    monkeypatch.setattr(getattr(models, estimator), "fit", fit)
    monkeypatch.setattr(models, "PART_ROWS", 5, raising=False)
    with pytest.raises(Fitted):
        getattr(models, job)(_lines(spark, small))
    [(fitted, largest)] = parts
    assert fitted > 20 and largest <= fitted / 2
