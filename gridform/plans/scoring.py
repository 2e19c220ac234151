"""Electricity-theft risk scores for the customers to be scored.

Customers who steal tend to show falling or erratic readings before a
theft is detected. Features are computed per customer (account number and
successor) with algebraic aggregates (counts, sums, sums of squares, a
regression slope) and quantiles from counts of equal readings, all combined
map-side, so a customer holding a large share of the readings never lands
whole in one task. A logistic regression (Spark MLlib) is fitted on the TRAIN
customers that are not to be scored, labelled positive when a confirmed theft
case exists for them, and scores the customers on the scoring list. Scores are rounded to six decimals so that the tiny
floating-point differences of partition-dependent summation order cannot
change them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.values import blank_to_null, integer_value
from ..operators.joins import DEFAULT_BROADCAST_MAX_ROWS, maybe_broadcast, null_safe_condition
from ..operators.quantiles import counted_quantiles
from ..session import stored

CUSTOMER = ("ACCT_NBR", "successor")

FEATURES = (
    "log_readings",
    "log_mean",
    "variation",
    "trend",
    "late_share",
    "low_high",
    "min_mean",
    "nonpositive",
    "no_readings",
    "capacity_log",
    "medium_voltage",
    "controlled",
    "requests",
    "periods",
)


def _times(exact: Column, number: str) -> Column:
    """A decimal times a whole number, as a decimal; NULL beyond 38 digits."""
    return F.try_multiply(exact, F.col(number).cast("decimal(19, 0)"))


def reading_features(readings: DataFrame) -> DataFrame:
    """Per-customer statistics of the conformed readings.

    Quantiles are exact and sums are decimal, so the order of the readings
    changes nothing. Energies of 10^15 and more are errors and don't count.
    """
    valid = (
        readings.where("try_cast(energy AS decimal(18, 3)) IS NOT NULL AND date IS NOT NULL")
        .select(*CUSTOMER, "energy", F.datediff(F.col("date"), F.lit("2000-01-01").cast("date")).alias("day"))
    )
    # Read twice below; reading texts as numbers and dates costs more than all that follows.
    valid = stored(valid, "valid-readings")
    midpoint = valid.agg(F.percentile("day", 0.5).alias("m")).collect()[0]["m"]
    late = F.col("day") >= F.lit(midpoint if midpoint is not None else 0.0)

    # Readings of a customer with the same energy are counted first, so that one pass serves sums
    # and quantiles. Sums of energies follow from these counts, and only counts are shuffled.
    day = F.col("day").cast("bigint")
    counts = valid.groupBy(*CUSTOMER, "energy").agg(
        F.count("*").alias("times"), F.sum(day).alias("days"), F.sum(day * day).alias("day_squares"), F.count_if(late).alias("late")
    )
    exact = F.col("energy").try_cast("decimal(18, 3)")
    sums = {
        "days": F.col("days"),
        "day_squares": F.col("day_squares"),
        "late": F.col("late"),
        "energies": _times(exact, "times"),
        "energy_squares": _times(exact * exact, "times"),
        "products": _times(exact, "days"),
        "late_energy": _times(exact, "late"),
        "below": F.when(F.col("energy") <= 0, F.col("times")).otherwise(0),
    }
    found = counted_quantiles(counts, CUSTOMER, "energy", "times", {"low": 0.0, "q10": 0.1, "q90": 0.9}, sums)

    n, days, energy = F.col("members"), F.col("days").cast("double"), F.col("energies").cast("double")
    day_squares = F.col("day_squares").cast("double") - days * days / n
    energy_squares = F.col("energy_squares").cast("double") - energy * energy / n
    products = F.col("products").cast("double") - days * energy / n
    agg = found.select(
        *CUSTOMER,
        n.alias("n"),
        (energy / n).alias("mean"),
        F.when(n > 1, F.sqrt(F.greatest(energy_squares, F.lit(0.0)) / (n - 1))).alias("sd"),
        F.when(day_squares > 0.4, 365.25 * products / day_squares).alias("slope"),
        F.try_divide(F.col("late_energy").cast("double"), "late").alias("late_mean"),
        F.try_divide((F.col("energies") - F.col("late_energy")).cast("double"), n - F.col("late")).alias("early_mean"),
        "q10",
        "q90",
        "low",
        (F.col("below") / n).alias("nonpositive"),
    )
    safe_mean = F.when(F.abs(F.col("mean")) > 1e-9, F.col("mean"))
    return agg.select(
        *CUSTOMER,
        F.log1p(F.col("n").cast("double")).alias("log_readings"),
        F.log1p(F.greatest(F.col("mean"), F.lit(0.0))).alias("log_mean"),
        (F.col("sd") / safe_mean).alias("variation"),
        (F.col("slope") / safe_mean).alias("trend"),
        (F.col("late_mean") / F.when(F.abs(F.col("early_mean")) > 1e-9, F.col("early_mean"))).alias("late_share"),
        (F.col("q10") / F.when(F.abs(F.col("q90")) > 1e-9, F.col("q90"))).alias("low_high"),
        (F.col("low") / safe_mean).alias("min_mean"),
        "nonpositive",
    )


def customer_features(conformed: Mapping[str, DataFrame]) -> DataFrame:
    """One row per customer of the records: reading statistics and record attributes.

    `test` is false for a customer with any record outside the TEST delivery.
    """
    records = conformed["records"].groupBy(*CUSTOMER).agg(
        F.min("test").alias("test"),
        F.log1p(F.greatest(F.max("capacity"), F.lit(0.0))).alias("capacity_log"),
        F.max((F.col("voltage") == "MED").cast("double")).alias("medium_voltage"),
        F.max((F.col("control") == "Y").cast("double")).alias("controlled"),
    )
    requests = conformed["requests"].groupBy(*CUSTOMER).agg(F.count(F.lit(1)).alias("requests"))
    periods = conformed["supply_periods"].groupBy(*CUSTOMER).agg(F.count(F.lit(1)).alias("periods"))
    reads = reading_features(conformed["readings"])

    def on(a, b):
        return a["ACCT_NBR"].eqNullSafe(b["ACCT_NBR"]) & a["successor"].eqNullSafe(b["successor"])

    df = records
    for side in (reads, requests, periods):
        df = df.join(side, on(df, side), "left").drop(side["ACCT_NBR"]).drop(side["successor"])
    return df.select(
        *CUSTOMER,
        "test",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES if c != "no_readings"],
        F.col("log_readings").isNull().cast("double").alias("no_readings"),
    ).select(*CUSTOMER, "test", *FEATURES)


def theft_labels(thefts_raw: DataFrame) -> DataFrame:
    """Customers with at least one confirmed theft case."""
    return (
        thefts_raw.select(
            blank_to_null("ACCT_NBR").alias("ACCT_NBR"), integer_value("SUCCESSOR").alias("successor")
        )
        .distinct()
        .withColumn("label", F.lit(1.0))
    )


def labelled(features: DataFrame, labels: DataFrame) -> DataFrame:
    cond = features["ACCT_NBR"].eqNullSafe(labels["ACCT_NBR"]) & features["successor"].eqNullSafe(
        labels["successor"]
    )
    return (
        features.join(labels, cond, "left")
        .drop(labels["ACCT_NBR"])
        .drop(labels["successor"])
        .withColumn("label", F.coalesce(F.col("label"), F.lit(0.0)))
    )


# Training rows per partition: every optimizer iteration is one Spark job
# over the training set, so partitions are sized to the data, not the cluster.
TRAIN_ROWS_PER_PARTITION = 50_000


def sized_for_training(train: DataFrame, rows_per_partition: int = TRAIN_ROWS_PER_PARTITION) -> DataFrame:
    """The training set cached in about one partition per `rows_per_partition` rows."""
    rows = train.count()
    wanted = max(1, -(-rows // rows_per_partition))
    try:
        current = train.rdd.getNumPartitions()
    except Exception:
        current = wanted
    sized = train.coalesce(wanted) if wanted < current else train
    return sized.persist()


def fit(train: DataFrame, reg: float = 0.01, max_iter: int = 100):
    """Fit the scaler and the logistic regression on labelled customers."""
    sized = sized_for_training(train)
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(
            featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=max_iter
        ),
    ]
    try:
        return Pipeline(stages=stages).fit(sized)
    finally:
        sized.unpersist()


def score(model, customers: DataFrame, keep=("account_id", "successor")) -> DataFrame:
    """Probability of theft per customer, rounded to six decimals."""
    scored = model.transform(customers)
    return scored.select(*keep, F.round(vector_to_array(F.col("probability"))[1], 6).alias("score"))


def theft_risk_scores(
    conformed: Mapping[str, DataFrame],
    thefts_raw: DataFrame,
    scored_customers: DataFrame,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Scores of `scored_customers` (account_id, ACCT_NBR, successor).

    The model learns from the TRAIN customers that are not among them, so no theft of a
    scored customer can reach its score.
    """
    features = customer_features(conformed).persist()
    targets = scored_customers.select("account_id", *CUSTOMER).distinct()
    cond = null_safe_condition(targets, features, [(c, c) for c in CUSTOMER])
    others = features.where(~F.col("test")).join(targets, cond, "left_anti")
    model = fit(labelled(others, theft_labels(thefts_raw)))
    rows = targets.join(features.drop("test"), cond, "left").drop(features["ACCT_NBR"]).drop(features["successor"])
    rows = rows.select(
        "account_id",
        *CUSTOMER,
        *[
            F.coalesce(F.col(c), F.lit(1.0 if c == "no_readings" else 0.0)).alias(c)
            for c in FEATURES
        ],
    )
    return score(model, rows)


def holdout_auc(conformed: Mapping[str, DataFrame], thefts_raw: DataFrame, accounts: DataFrame) -> float:
    """Area under the ROC curve on TRAIN customers whose account id is a multiple of 5.

    The model is fitted without those customers and then scores them.
    """
    features = customer_features(conformed).where(~F.col("test")).persist()
    data = labelled(features, theft_labels(thefts_raw))
    ids = maybe_broadcast(
        accounts.select(F.col("ACCT_NBR").alias("__acct"), "account_id"), accounts.count(), DEFAULT_BROADCAST_MAX_ROWS
    )
    data = data.join(ids, data["ACCT_NBR"].eqNullSafe(ids["__acct"]), "left").drop("__acct")
    held = F.coalesce(F.col("account_id") % 5 == 0, F.lit(False))
    model = fit(data.where(~held))
    scored = model.transform(data.where(held))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC"
    )
    area = float(evaluator.evaluate(scored))
    features.unpersist()
    return area
