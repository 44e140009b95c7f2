"""Build and test the staging views, the enriched fact and the KPI mart.

Models are built in dependency order: stg_streams and stg_tracks as views,
then fct_streams and mart_discovery_efficiency as stored tables, fully
rebuilt on every run.  The mart is computed from the stored fact, so its plan
starts from storage rather than from the whole staging lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.marts import discovery_mart
from encore.operators.model_tests import run_model_tests
from encore.operators.quality import gate_failures
from encore.operators.staging import enrich_listens, stage_listens, stage_tracks
from encore.sources.warehouse import store_version, switch_to
from encore.tables import Star

MODELS_DATABASE = "listening_models"


def build_models_from(
    spark: SparkSession, listens: DataFrame, tracks: DataFrame, database: str = MODELS_DATABASE
) -> tuple[DataFrame, DataFrame]:
    """Build the four models, run their tests and return (report, test results).

    The test results are stored as `<database>.model_test_results` and the
    overall outcome as `<database>.build_status` (status passed or failed).
    The tables change together at the end, so a stopped build changes nothing.
    """
    stage_listens(listens).createOrReplaceTempView("stg_streams")
    stage_tracks(tracks).createOrReplaceTempView("stg_tracks")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    fct_name = f"{database}.fct_streams"
    mart_name = f"{database}.mart_discovery_efficiency"
    fct = store_version(spark, enrich_listens(spark.table("stg_streams"), spark.table("stg_tracks")), fct_name)
    mart = store_version(spark, discovery_mart(fct.read(spark)), mart_name)

    tests = run_model_tests(fct.read(spark), spark.table("stg_tracks"), mart.read(spark))
    tests = store_version(spark, tests, f"{database}.model_test_results")
    stored_tests = tests.read(spark)
    outcome = "failed" if gate_failures(stored_tests, "test_name") else "passed"
    status = store_version(spark, spark.createDataFrame([(outcome,)], "status string"), f"{database}.build_status")
    switch_to(spark, [fct, mart, tests, status])

    def count(model: str, kind: str, source: str) -> DataFrame:
        return spark.table(source).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(model).alias("model"), F.lit(kind).alias("kind"), "row_count"
        )

    report = (
        count("stg_streams", "view", "stg_streams")
        .unionByName(count("stg_tracks", "view", "stg_tracks"))
        .unionByName(count("fct_streams", "table", fct_name))
        .unionByName(count("mart_discovery_efficiency", "table", mart_name))
    )
    return report, stored_tests


def build_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build and test the models from the folder's tables; report (model, kind, row_count)."""
    star = Star(spark, folder)
    report, _ = build_models_from(spark, star.listens, star.tracks)
    return report


def model_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Build the models and report the eight declared tests."""
    star = Star(spark, folder)
    _, tests = build_models_from(spark, star.listens, star.tracks)
    return tests


STAGE_SCHEMA = T.StructType([T.StructField("stage", T.StringType()), T.StructField("status", T.StringType())])


def validate_load_build_from(
    spark: SparkSession,
    listens: DataFrame,
    tracks: DataFrame,
    platforms: DataFrame,
    calendar: DataFrame,
    star_database: str = "listening_star",
    models_database: str = MODELS_DATABASE,
) -> DataFrame:
    """Gate, then load the star, then build and test the models; stop at the first failure.

    Returns (stage, status) with status passed, failed or skipped.  A stage
    after a failure neither runs nor writes.
    """
    from encore.operators.quality import raw_listens_gate
    from encore.sources.warehouse import load_star_schema

    statuses: list[tuple[str, str]] = []
    gate = raw_listens_gate(spark, listens, tracks, platforms)
    if gate_failures(gate):
        statuses += [("validate", "failed"), ("load", "skipped"), ("build", "skipped")]
        return spark.createDataFrame(statuses, STAGE_SCHEMA)
    statuses.append(("validate", "passed"))
    load_star_schema(spark, listens, tracks, platforms, calendar, star_database).collect()
    statuses.append(("load", "passed"))
    stored_fact = spark.table(f"{star_database}.fct_streams")
    stored_tracks = spark.table(f"{star_database}.dim_track")
    _, tests = build_models_from(spark, stored_fact, stored_tracks, models_database)
    statuses.append(("build", "failed" if gate_failures(tests, "test_name") else "passed"))
    return spark.createDataFrame(statuses, STAGE_SCHEMA)


def validate_load_build(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly run over the folder's tables."""
    star = Star(spark, folder)
    return validate_load_build_from(spark, star.listens, star.tracks, star.platforms, star.calendar)
