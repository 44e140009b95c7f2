"""Learned models of listening behaviour: skip propensity, the driver ranking
behind it, and next-month churn.

All features are categorical or bucketed, so training rows are the distinct
feature combinations with their label and event count.  Logistic regression
with the count as weight has the same likelihood as training on every event,
but its cost no longer grows with the event volume.  Scoring applies the
fitted pipeline (JVM transformers, no Python) to every event or user-month.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SKIP_FACTORS = ["stream_source", "main_genre", "listen_hour", "platform_id", "is_subscriber"]
# Levels are the value's text after "=", so an empty string is a level too;
# NULL is the level without the marker.
NULL_LEVEL = "NULL"
_MARK = "="


def as_levels(frame: DataFrame, factors) -> DataFrame:
    """Factor columns as text levels, NULL as a level of its own."""
    return frame.select(
        "*",
        *[
            F.coalesce(F.concat(F.lit(_MARK), F.col(f).cast("string")), F.lit(NULL_LEVEL)).alias(f"_lvl_{f}")
            for f in factors
        ],
    )


def level_value(level: str) -> str | None:
    """The original value text of a level, None for the NULL level."""
    return None if level == NULL_LEVEL else level[len(_MARK):]


def weighted_rows(frame: DataFrame, factors, label: str) -> DataFrame:
    """Distinct (levels, label) combinations with their row count as `weight`.

    Their number is bounded by the product of the factor level counts, not by
    the events.  They stay in the partitions in which they were counted, which
    adaptive execution merges while they are small.
    """
    return (
        frame.groupBy(*[f"_lvl_{f}" for f in factors], F.col(label).cast("double").alias("label"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .cache()
    )


def categorical_pipeline(factors, reg_param: float = 1e-4) -> Pipeline:
    """Index, one-hot encode and fit a weighted logistic regression."""
    levels = [f"_lvl_{f}" for f in factors]
    indexed = [f"_idx_{f}" for f in factors]
    onehot = [f"_vec_{f}" for f in factors]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=levels, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep", dropLast=False),
            VectorAssembler(inputCols=onehot, outputCol="features"),
            LogisticRegression(
                featuresCol="features", labelCol="label", weightCol="weight", regParam=reg_param, maxIter=50
            ),
        ]
    )


def positive_probability(model: PipelineModel, frame: DataFrame, name: str) -> DataFrame:
    """`frame` scored by `model`, with the positive-class probability as `name`."""
    scored = model.transform(frame)
    helper = [c for c in scored.columns if c.startswith(("_lvl_", "_idx_", "_vec_"))]
    return scored.withColumn(name, vector_to_array("probability")[1]).drop(
        *helper, "features", "rawPrediction", "probability", "prediction"
    )


def skip_events(enriched_with_genre: DataFrame) -> DataFrame:
    """Events with a known skip flag and their factor levels."""
    return as_levels(enriched_with_genre.where(F.col("is_skipped").isNotNull()), SKIP_FACTORS)


def fit_skip_model(events: DataFrame) -> PipelineModel:
    """Fit skip probability on (source, genre, hour, platform, plan)."""
    return categorical_pipeline(SKIP_FACTORS).fit(weighted_rows(events, SKIP_FACTORS, "is_skipped"))


def skip_propensity(enriched_with_genre: DataFrame) -> DataFrame:
    """Every enriched event with its modelled skip probability.

    Events without a skip flag are scored too; only training needs the label.
    """
    events = skip_events(enriched_with_genre)
    model = fit_skip_model(events)
    cols = [c for c in enriched_with_genre.columns if c not in ("completion_ratio", "is_engaged_stream")]
    return positive_probability(model, as_levels(enriched_with_genre, SKIP_FACTORS), "skip_probability").select(
        *cols, "skip_probability"
    )


DRIVER_SCHEMA = T.StructType(
    [
        T.StructField("factor", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("odds_ratio", T.DoubleType()),
        T.StructField("importance_rank", T.LongType()),
    ]
)


def skip_drivers(spark: SparkSession, enriched_with_genre: DataFrame) -> DataFrame:
    """Factor levels ranked by their learned effect on the odds of a skip.

    The coefficients come from the weighted model; the table has one row per
    level seen in training, so its size is bounded by the factor levels, not by
    the events.
    """
    model = fit_skip_model(skip_events(enriched_with_genre))
    indexer, lr = model.stages[0], model.stages[-1]
    coefs = lr.coefficients.toArray()
    rows, offset = [], 0
    for factor, labels in zip(SKIP_FACTORS, indexer.labelsArray):
        size = len(labels) + 1  # one slot more for levels unseen in training
        for i, label in enumerate(labels):
            c = float(coefs[offset + i])
            rows.append((factor, level_value(label), c, math.exp(c)))
        offset += size
    ranked = sorted(rows, key=lambda r: (-abs(r[2]), r[0], r[1] or ""))
    return spark.createDataFrame(
        [(f, lvl, c, o, i + 1) for i, (f, lvl, c, o) in enumerate(ranked)], DRIVER_SCHEMA
    )


# Churn ------------------------------------------------------------------------

CHURN_FACTORS = [
    "month", "volume_band", "days_band", "skip_band", "liked", "premium", "tenure_band", "signup_band", "country",
]


def last_full_month(staged: DataFrame):
    """First day of the latest month with events on at least half of its days.

    A few events dated after the end of the data don't open a new month.
    """
    days = staged.where(F.col("listen_date").isNotNull()).select("listen_date").distinct()
    per_month = days.groupBy(F.trunc("listen_date", "month").alias("month_start")).agg(F.count(F.lit(1)).alias("days"))
    return per_month.where(F.col("days") * 2 >= F.dayofmonth(F.last_day("month_start"))).agg(F.max("month_start")).scalar()


def user_months(staged: DataFrame, listeners: DataFrame) -> DataFrame:
    """One row per user and active month with bucketed features and the churn label.

    churned is true when the user has no event in the following month; it is
    NULL from the last full month on, whose next month lies outside the data.
    Users without a listener row have no country and no sign-up band.
    """
    events = staged.where(F.col("user_id").isNotNull() & F.col("listen_date").isNotNull())
    month = F.col("month_start")
    per_month = events.groupBy("user_id", F.trunc("listen_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("streams"),
        F.size(F.collect_set("listen_date")).alias("active_days"),  # at most 31 values
        F.try_divide(F.count_if("is_skipped").cast("double"), F.count("is_skipped").cast("double")).alias("skip_rate"),
        (F.count_if("is_liked") > 0).alias("liked"),
        (F.count_if("is_subscriber") > 0).alias("premium"),
    )
    people = listeners.groupBy("user_id").agg(
        F.min("signup_date").alias("signup_date"), F.min(F.lower(F.trim("country"))).alias("country")
    )
    by_user = Window.partitionBy("user_id").orderBy("month_start")
    with_next = per_month.join(people, "user_id", "left").select(
        "*", F.lead("month_start").over(by_user).alias("next_month"), F.row_number().over(by_user).alias("months_seen")
    )
    since_signup = F.floor(F.months_between(month, F.trunc("signup_date", "month")) / 6)
    return with_next.select(
        "user_id",
        "month_start",
        F.month(month).alias("month"),
        "streams",
        "active_days",
        "skip_rate",
        "liked",
        "premium",
        "country",
        F.least(F.floor(F.log2(F.col("streams"))), F.lit(8)).cast("int").alias("volume_band"),
        F.least(F.floor(F.log2(F.col("active_days"))), F.lit(5)).cast("int").alias("days_band"),
        F.floor(F.coalesce(F.col("skip_rate"), F.lit(0.0)) * 5).cast("int").alias("skip_band"),
        F.least(F.col("months_seen"), F.lit(6)).alias("tenure_band"),
        F.when(since_signup.isNotNull(), F.greatest(F.lit(-1), F.least(since_signup, F.lit(6)))).cast("int").alias("signup_band"),
        F.when(month < last_full_month(staged), ~F.col("next_month").eqNullSafe(F.add_months(month, 1))).alias("churned"),
    )


def churn_scores(staged: DataFrame, listeners: DataFrame, train_until=None) -> tuple[DataFrame, PipelineModel]:
    """Score every user-month; the model trains on the labelled months up to `train_until`.

    Returns (scores, model).  Labelled months after `train_until` are held out
    for evaluation; without it all labelled months are used.
    """
    months = as_levels(user_months(staged, listeners), CHURN_FACTORS)
    train = months.where(F.col("churned").isNotNull())
    if train_until is not None:
        train = train.where(F.col("month_start") <= F.lit(train_until))
    model = categorical_pipeline(CHURN_FACTORS).fit(weighted_rows(train, CHURN_FACTORS, "churned"))
    return positive_probability(model, months, "churn_probability"), model


def churn_prediction(staged: DataFrame, listeners: DataFrame) -> DataFrame:
    """Probability that each listener active in the last full month stops in the next."""
    scores, _ = churn_scores(staged, listeners)
    return scores.where(F.col("month_start") == last_full_month(staged)).select(
        "user_id", "month_start", "churn_probability"
    )
