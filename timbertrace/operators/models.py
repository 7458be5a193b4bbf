"""Learned forecasts over the order-line fact, trained with Spark MLlib.

Both models use only what is known before anything arrives: supplier, species,
grade, specified dimensions, ordered quantities, delivery number and the due
and contract dates. Training rows whose ``order_line_id`` falls in the holdout
residue class are kept out of fitting and scored, so quality can be measured
on lines the model has not seen. Training and scoring are distributed; nothing
is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import not_true
from ..session import shared_dir

CATEGORICAL = ["supplier_key", "species_name", "grade_name"]
NUMERIC = ["height", "width", "length", "ordered_meters", "ordered_packs", "ordered_volume",
           "order_line_number"]
PRIOR_ROWS = 20  # how many rows of the overall mean each category's own mean is mixed with
PART_ROWS = 50_000  # stored rows that one task reads, about


def line_features(lines: DataFrame) -> DataFrame:
    """Pre-arrival features: categories as text, numbers with NULL indicators,
    and calendar terms of the due and contract dates."""
    due, sent = F.col("order_due_date"), F.col("contract_sent_date")
    epoch = F.lit("1970-01-01").cast("date")
    columns: dict[str, Column] = {
        "supplier_key": F.coalesce(F.col("supplier_id").cast("string"), F.lit("none")),
        "species_name": F.coalesce("species_name", F.lit("none")),
        "grade_name": F.coalesce("grade_name", F.lit("none")),
        "f_due_day": F.coalesce(F.datediff(due, epoch), F.lit(0)).cast("double"),
        "f_due_month": F.coalesce(F.month(due), F.lit(0)).cast("double"),
        "f_due_weekday": F.coalesce(F.dayofweek(due), F.lit(0)).cast("double"),
        "f_sent_day": F.coalesce(F.datediff(sent, epoch), F.lit(0)).cast("double"),
        "f_planned_lead": F.coalesce(F.datediff(due, sent), F.lit(0)).cast("double"),
        "f_due_missing": due.isNull().cast("double"),
        "f_sent_missing": sent.isNull().cast("double"),
    }
    for c in NUMERIC:
        columns[f"f_{c}"] = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        columns[f"f_{c}_missing"] = F.col(c).isNull().cast("double")
    kept = ["order_line_id", "days_first_arrival_vs_due", "first_arrival_date",
            "contract_sent_date", "pending_meters", "is_finished"]
    features = lines.select(*kept, *[v.alias(k) for k, v in columns.items()])
    # Fitting scans its input many times; one checkpoint in the shared folder
    # replaces recomputing the order-line fact on every pass.
    shared_dir(lines.sparkSession)
    return _stored(features, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _stored(rows: DataFrame, parts: int) -> DataFrame:
    """A checkpoint in even parts. Left alone, Spark merges parts by their compressed size in the
    shuffle before, of which the stored rows are a multiple."""
    return rows.repartition(parts, "order_line_id").checkpoint()


def _with_rates(rows: DataFrame, fit_rows: DataFrame) -> DataFrame:
    """Adds one number per category: the mean label of its fitted rows, drawn towards the mean of all.

    A column for each supplier would make every row as wide as the list of suppliers is long. Categories
    without a fitted row have the mean of all.
    """
    mean = fit_rows.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    for c in CATEGORICAL:
        rate = (F.sum("label") + PRIOR_ROWS * mean) / (F.count(F.lit(1)) + PRIOR_ROWS)
        rates = fit_rows.groupBy(c).agg(rate.alias(f"f_{c}"))
        rows = rows.join(rates, c, "left").withColumn(f"f_{c}", F.coalesce(f"f_{c}", F.lit(mean)))
    return rows


def _assembled(fit_rows: DataFrame, to_score: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both frames with ``features``, whose length depends on no table; stored, as fitting scans them often."""
    numeric = (["f_due_day", "f_due_month", "f_due_weekday", "f_sent_day", "f_planned_lead",
                "f_due_missing", "f_sent_missing"]
               + [f"f_{c}" for c in NUMERIC] + [f"f_{c}_missing" for c in NUMERIC])
    assembler = VectorAssembler(inputCols=[f"f_{c}" for c in CATEGORICAL] + numeric, outputCol="features")
    rows = (fit_rows.withColumn("fitted", F.lit(True))
            .unionByName(to_score.withColumn("fitted", F.lit(False)), allowMissingColumns=True))
    parts = 1 + rows.count() // PART_ROWS
    rows = _stored(assembler.transform(_with_rates(rows, fit_rows))
                   .select("order_line_id", "holdout", "label", "fitted", "features"), parts)
    return rows.filter("fitted"), rows.filter("NOT fitted")


def _split(training: DataFrame, scoring: DataFrame, holdout_modulus: int):
    holdout_rows = training.filter(F.col("order_line_id") % holdout_modulus == 0)
    fit_rows = training.filter(F.col("order_line_id") % holdout_modulus != 0)
    to_score = (scoring.withColumn("holdout", F.lit(False))
                .unionByName(holdout_rows.drop("label").withColumn("holdout", F.lit(True))))
    return fit_rows, to_score


def _one_per_line(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["order_line_id"])


def late_arrival_risk(lines: DataFrame, holdout_modulus: int = 5, seed: int = 7) -> DataFrame:
    """Probability that each open line's first arrival will be after its due date.

    Training rows are lines with a known first-arrival delay (label: later than
    due); scoring rows are unfinished lines still pending with no arrival yet.
    """
    feats = line_features(lines)
    training = _one_per_line(feats.filter(F.col("days_first_arrival_vs_due").isNotNull())) \
        .withColumn("label", (F.col("days_first_arrival_vs_due") > 0).cast("double"))
    scoring = _one_per_line(feats.filter((F.col("pending_meters") > 0) & not_true("is_finished")
                                         & F.col("first_arrival_date").isNull()))
    fit_rows, to_score = _split(training, scoring, holdout_modulus)
    fit_rows, to_score = _assembled(fit_rows, to_score)
    model = GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, stepSize=0.2,
                          seed=seed).fit(fit_rows)
    scored = model.transform(to_score)
    return scored.select("order_line_id", "holdout",
                         vector_to_array("probability")[1].cast("double").alias("late_probability"))


def lead_time_forecast(lines: DataFrame, holdout_modulus: int = 5, seed: int = 7) -> DataFrame:
    """Forecast days from contract date to first arrival for each open line."""
    feats = line_features(lines)
    target = F.datediff("first_arrival_date", "contract_sent_date")
    training = _one_per_line(feats.filter(F.col("contract_sent_date").isNotNull()
                                          & F.col("first_arrival_date").isNotNull())) \
        .withColumn("label", target.cast("double"))
    scoring = _one_per_line(feats.filter(F.col("contract_sent_date").isNotNull()
                                         & (F.col("pending_meters") > 0) & not_true("is_finished")
                                         & F.col("first_arrival_date").isNull()))
    fit_rows, to_score = _split(training, scoring, holdout_modulus)
    fit_rows, to_score = _assembled(fit_rows, to_score)
    model = GBTRegressor(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, stepSize=0.2,
                         lossType="absolute", seed=seed).fit(fit_rows)
    return model.transform(to_score).select("order_line_id", "holdout",
                                            F.col("prediction").cast("double").alias("predicted_days"))
