"""Queries that measure the effect of promotions on open-day sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from tillhouse.operators import cohorts, iterative_lift, lift
from tillhouse.queries import inputs


def promo_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel of open store-days used to measure promotion lift."""
    return inputs.read_panel(spark, data_dir)


def cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean open-day sales for the promo and non-promo cohorts."""
    return cohorts.unpivot_cohort_means(
        cohorts.welch_ttest(inputs.read_panel(spark, data_dir))
    )


def monthly_effect_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the promotion effect size (Cohen's d) by store type and month."""
    panel = inputs.read_panel(spark, data_dir).withColumn(
        "month", trunc("sale_date", "month")
    )
    return cohorts.cohens_d(
        panel, ["store_type", "month"], inputs.stores(spark, data_dir)
    )


def chain_welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on promo versus non-promo open-day sales across the chain."""
    return cohorts.welch_ttest(inputs.read_panel(spark, data_dir))


def store_welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on promo versus non-promo open-day sales for each store."""
    return cohorts.welch_ttest(
        inputs.read_panel(spark, data_dir), ["store_key"]
    ).withColumnRenamed("store_key", "store_id")


def chain_promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate chain-wide lift, its standard error and t-statistic using store and weekday fixed effects."""
    return lift.fixed_effects_lift(inputs.read_panel(spark, data_dir))


def store_promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's lift and its confidence interval using weekday fixed effects."""
    store_lifts = lift.fixed_effects_lift(
        inputs.read_panel(spark, data_dir), ["store_key"]
    )
    return store_lifts.withColumnRenamed("store_key", "store_id").drop("cohens_d")


def segment_promo_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full promotion analysis by store type and assortment."""
    segment_keys = ["store_type", "assortment_name"]
    return lift.promo_effect(
        inputs.read_panel(spark, data_dir), segment_keys, inputs.stores(spark, data_dir)
    )


def store_date_effects_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lift using store and date fixed effects, which also absorb seasonality and chain-wide shocks."""
    return iterative_lift.store_date_effects_lift(inputs.read_panel(spark, data_dir))


def multiplicative_promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lift and weekly seasonality as multiplicative factors that apply regardless of store size."""
    return iterative_lift.multiplicative_lift(inputs.read_panel(spark, data_dir))


def clustered_lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate chain-wide lift with a cluster-robust confidence interval to allow for within-store correlation."""
    return lift.clustered_lift(inputs.read_panel(spark, data_dir))


def bootstrap_uplift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unadjusted uplift with a 95% confidence interval from a store-level cluster bootstrap."""
    return cohorts.bootstrap_uplift(inputs.read_panel(spark, data_dir))
