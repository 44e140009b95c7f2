"""Jobs for listener lifecycle questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import lifecycle as lc
from encore.operators.staging import stage_listens
from encore.tables import Star


def monthly_churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly churn of active users, months 1 to 11 of 2024."""
    return lc.monthly_churn_rate(stage_listens(Star(spark, folder).listens))


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Retention per 2024 signup cohort and month since signup."""
    star = Star(spark, folder)
    return lc.signup_cohort_retention(stage_listens(star.listens), star.listeners)


def subscription_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Free users who later subscribed, with the day they converted."""
    return lc.subscription_conversions(stage_listens(Star(spark, folder).listens))


def rpm_by_month_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per thousand active users by 2024 month and platform."""
    star = Star(spark, folder)
    return lc.rpm_by_month_platform(stage_listens(star.listens, keep_revenue=True), star.platforms)


def growth_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """New, retained, resurrected and churned listeners per month."""
    return lc.growth_accounting(stage_listens(Star(spark, folder).listens))


def conversion_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Free-to-paid conversion by the discovery sources used while free."""
    return lc.conversion_by_source(stage_listens(Star(spark, folder).listens))


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue change by new, returned, staying and lost listeners."""
    return lc.revenue_bridge(stage_listens(Star(spark, folder).listens, keep_revenue=True))


def plan_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's premium and free periods."""
    return lc.plan_history(stage_listens(Star(spark, folder).listens, keep_revenue=True))
