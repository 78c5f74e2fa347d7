"""Account behaviour models trained with Spark MLlib."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.accounts import ACTIVE, PASSIVE, has_known_type
from daybook.functions.money import total, totals
from daybook.operators.intervals import latest
from daybook.operators.sets import union_by_name
from daybook.parallel import run_concurrently
from daybook.plans.legs import legs
from daybook.storage.scratch import checkpoint

PROFILE_FEATURES = ("debits", "credits", "debit_volume", "credit_volume", "active_days")

_LOG_PROFILE_FEATURES = tuple(f"log1p({name})" for name in PROFILE_FEATURES)
_MEAN_LOG_AMOUNT = "(debit_size + credit_size) / (debits + credits)"
_TYPE_FEATURES = (
    *_LOG_PROFILE_FEATURES,
    "debits / (debits + credits)",
    "weekend_legs / (debits + credits)",
    _MEAN_LOG_AMOUNT,
    f"coalesce(try_divide(debit_size, debits), {_MEAN_LOG_AMOUNT})",
    f"coalesce(try_divide(credit_size, credits), {_MEAN_LOG_AMOUNT})",
)


def build_account_profiles(postings: DataFrame) -> DataFrame:
    """Compute ``PROFILE_FEATURES``, the weekend leg count and summed debit and credit log amounts per account."""
    aggregations = {
        "debits": "count_if(is_debit)",
        "credits": "count_if(NOT is_debit)",
        "weekend_legs": "count_if(weekday(on_date) >= 5)",
        # A bitmap per 64-day bucket counts distinct days without shuffling one row per day.
        "active_days": "bit_count(bit_or(shiftleft(1L, unix_date(on_date) & 63)))",
        "debit_size": "sum(coalesce(log1p(abs(debet_amount)), 0))",
        "credit_size": "sum(coalesce(log1p(abs(credit_amount)), 0))",
    }
    return (
        legs(postings)
        .groupBy("account_rk", F.expr("shiftright(unix_date(on_date), 6)"))
        .agg(
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregations.items()),
            total("abs(debet_amount)", "debit_volume"),
            total("abs(credit_amount)", "credit_volume"),
        )
        .groupBy("account_rk")
        .agg(
            *(F.sum(name).alias(name) for name in aggregations),
            *totals("debit_volume", "credit_volume"),
        )
        .withColumn("active_days", F.col("active_days").cast("int"))
    )


def segment_accounts(postings: DataFrame, count: int, seed: int = 1) -> DataFrame:
    """Cluster accounts into ``count`` segments using k-means on standardised, log-transformed profile features."""
    profiles = checkpoint(
        build_account_profiles(postings).select("account_rk", *PROFILE_FEATURES)
    )
    # Round so that floating-point noise doesn't give a constant feature a non-zero standard deviation.
    moments = profiles.selectExpr(
        *(
            f"struct(avg({x}), round(stddev_pop({x}), 12))"
            for x in _LOG_PROFILE_FEATURES
        )
    ).first()
    scaled = [
        f"({x} - {mean}D) / {stddev}D"
        for x, (mean, stddev) in zip(_LOG_PROFILE_FEATURES, moments)
        if stddev
    ]
    if not scaled:
        # Every feature has zero variance, which k-means can't handle.
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn("features", _assemble_vector(*scaled))
    model = KMeans(
        k=count, seed=seed, maxIter=30, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).select(*profiles.columns, "segment")


def predict_account_types(
    postings: DataFrame, accounts: DataFrame, n_folds: int = 3
) -> DataFrame:
    """Predict the probability that each posted account's type is active, using only posting features.

    Predictions are out-of-fold: each fold is scored by a logistic regression trained on the others.
    This keeps an account's stated type from leaking into its prediction, so mislabelled accounts stand out.
    """
    examples = checkpoint(
        build_account_profiles(postings)
        .join(latest(accounts, ["account_rk"], ["char_type"]), "account_rk")
        .select(
            "account_rk",
            F.col("char_type").alias("stated_type"),
            F.when(
                has_known_type(), (F.col("char_type") == ACTIVE).cast("double")
            ).alias("label"),
            F.pmod(F.xxhash64(*PROFILE_FEATURES), F.lit(n_folds)).alias("fold"),
            _assemble_vector(*_TYPE_FEATURES).alias("features"),
        )
    )
    scored = run_concurrently(
        postings.sparkSession,
        *(partial(_score_fold, examples, fold) for fold in range(n_folds)),
    )
    predicted = F.when(F.col("p_active") >= 0.5, ACTIVE).otherwise(PASSIVE)
    return union_by_name(scored).select(
        "account_rk", "stated_type", predicted.alias("predicted_type"), "p_active"
    )


def _score_fold(examples: DataFrame, fold: int) -> DataFrame:
    held_out = examples.filter(F.col("fold") == fold)
    training = examples.filter((F.col("fold") != fold) & F.isnotnull("label"))
    n_labelled, n_active = training.agg(
        F.count("*"), F.expr("count_if(label = 1)")
    ).first()
    if n_active in (0, n_labelled):
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        return held_out.withColumn("p_active", F.lit((n_active + 1) / (n_labelled + 2)))
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training)
    return model.transform(held_out).withColumn(
        "p_active", vector_to_array("probability")[1]
    )


def _assemble_vector(*expressions: str) -> Column:
    return array_to_vector(F.expr(f"array({', '.join(expressions)})"))
