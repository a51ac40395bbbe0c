"""Travel-time prediction per stop-to-stop edge, corrected by the session's recent pace.

Training rows are the session edge times of the first six UTC days. The base
prediction is the training median of the edge (the overall training median
for unseen edges). A session that has been running slow or fast tends to
keep doing so, so each row's pace is measured as the median, over the
session's previous ten traversals, of actual minutes divided by their edge
medians. The prediction is ``median * (1 + w * (pace - 1))``; the weight
``w`` is chosen among a few values by the mean absolute error on the last
training day, with medians fitted on the days before it (``w = 0`` is the
plain edge median, so the choice never does worse there). Every step is a
grouped aggregate, a join or a window over one session.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busclock.functions.timecols import DAY_MS, floor_div
from busclock.plans.sessions import SessionInputs, session_edge_times

KEYS = ["vehicle_no", "routeid", "sessionstarttime", "sessionendtime", "departed"]
SESSION = ["vehicle_no", "routeid", "sessionstarttime", "sessionendtime"]
EDGE = ["source", "destination"]
WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)
PACE_WINDOW = 10


def _labels(edge_times: DataFrame) -> DataFrame:
    return edge_times.where(F.col("minutes") > 0).withColumn("_day", floor_div("departed", DAY_MS))


def _edge_medians(train: DataFrame) -> DataFrame:
    return train.groupBy(*EDGE).agg(F.percentile("minutes", 0.5).alias("_em"))


def _median(df: DataFrame):
    return df.agg(F.percentile("minutes", 0.5)).collect()[0][0]


def with_pace(labels: DataFrame, medians: DataFrame, overall: float) -> DataFrame:
    """Add ``_em`` (edge median) and ``_pace`` (median recent ratio to the edge median, 1 if none)."""
    x = labels.join(medians, EDGE, "left") \
        .withColumn("_em", F.coalesce(F.col("_em"), F.lit(overall)))
    x = x.withColumn("_ratio", F.col("minutes") / F.col("_em"))
    w = Window.partitionBy(*SESSION).orderBy("departed", "source", "destination").rowsBetween(-PACE_WINDOW, -1)
    return x.withColumn("_pace", F.coalesce(F.percentile("_ratio", 0.5).over(w), F.lit(1.0)))


def _prediction(weight) -> F.Column:
    return F.col("_em") * (F.lit(1.0) + weight * (F.col("_pace") - 1.0))


def choose_weight(labels: DataFrame, first_day: int, train_days: int) -> float:
    """The pace weight with the least error on the last training day, fitted on the days before it."""
    fit = labels.where(F.col("_day") < first_day + train_days - 1)
    scored = with_pace(labels.where(F.col("_day") < first_day + train_days), _edge_medians(fit), _median(fit))
    held = scored.where(F.col("_day") == first_day + train_days - 1)
    errs = held.agg(*[F.avg(F.abs(_prediction(F.lit(w)) - F.col("minutes"))).alias(f"e{i}")
                      for i, w in enumerate(WEIGHTS)]).collect()[0]
    best, best_err = 0.0, errs["e0"]
    for i, w in enumerate(WEIGHTS):
        if errs[f"e{i}"] is not None and best_err is not None and errs[f"e{i}"] < best_err:
            best, best_err = w, errs[f"e{i}"]
    return best


def eta_edge_model(edge_times: DataFrame, train_days: int = 6) -> DataFrame:
    """Predicted minutes for every test row (departures after the first ``train_days`` UTC days)."""
    labels = _labels(edge_times)
    first = labels.agg(F.min("_day")).collect()[0][0]
    if first is None:
        return edge_times.sparkSession.createDataFrame(
            [], "vehicle_no string, routeid string, sessionstarttime bigint, sessionendtime bigint, departed bigint, "
                "predicted_minutes double")
    weight = choose_weight(labels, first, train_days)
    train = labels.where(F.col("_day") < first + train_days)
    scored = with_pace(labels, _edge_medians(train), _median(train))
    test = scored.where(F.col("_day") >= first + train_days)
    return test.select(*KEYS, _prediction(F.lit(weight)).alias("predicted_minutes"))


def baseline_error(edge_times: DataFrame, predictions: DataFrame, train_days: int = 6):
    """(model MAE, baseline MAE) over the test rows; the baseline is the training median per edge."""
    labels = _labels(edge_times)
    first = labels.agg(F.min("_day")).collect()[0][0]
    train = labels.where(F.col("_day") < first + train_days)
    test = labels.where(F.col("_day") >= first + train_days)
    base = test.join(_edge_medians(train), EDGE, "left").withColumn(
        "_em", F.coalesce(F.col("_em"), F.lit(_median(train))))
    joined = base.join(predictions, KEYS)
    row = joined.agg(F.avg(F.abs(F.col("predicted_minutes") - F.col("minutes"))).alias("m"),
                     F.avg(F.abs(F.col("_em") - F.col("minutes"))).alias("b")).collect()[0]
    return row["m"], row["b"]


def eta_edge_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = SessionInputs(spark, data_dir)
    return eta_edge_model(session_edge_times(f.visits, f.edges))
