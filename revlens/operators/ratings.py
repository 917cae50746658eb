"""Rating predictors, splits and error metrics as DataFrame operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import hash_bucket


def rating_view(reviews: DataFrame) -> DataFrame:
    """The three ids and the stars as a double ``label``: the rows rating models learn from."""
    return reviews.select("review_id", "user_id", "business_id", F.col("stars").cast("double").alias("label"))


def text_view(reviews: DataFrame) -> DataFrame:
    """The three ids, the text as ``review_text`` and the useful votes as ``label``."""
    return reviews.select("review_id", "user_id", "business_id", F.col("text").alias("review_text"),
                          F.col("useful").alias("label"))


def rating_mass(df: DataFrame, key: str, count_col: str, avg_col: str, prefix: str) -> DataFrame:
    """Per key its review count ``<prefix>_n`` and rating mass ``<prefix>_mass`` = count * average stars."""
    return df.select(key, F.col(count_col).alias(f"{prefix}_n"),
                     (F.col(count_col) * F.col(avg_col)).alias(f"{prefix}_mass"))


def drop_unscored(df: DataFrame, col: str = "prediction") -> DataFrame:
    """Rows whose ``col`` is neither null nor NaN (a factorisation model gives NaN for unseen ids)."""
    return df.where(F.col(col).isNotNull() & ~F.isnan(col))


def weighted_mean(n_u: Column, a_u: Column, n_b: Column, a_b: Column) -> Column:
    """(n_u*a_u + n_b*a_b) / (n_u + n_b); null when the counts sum to 0 or an input is null."""
    return F.try_divide(n_u * a_u + n_b * a_b, n_u + n_b)


def weighted_mean_rating(reviews: DataFrame, profiles: DataFrame, businesses: DataFrame) -> DataFrame:
    """Predict each review's stars from its user's and business's profile averages, weighted by counts.

    Reviews whose user or business has no profile drop out (inner joins).
    """
    users = rating_mass(profiles, "user_id", "review_count", "average_stars", "u")
    biz = rating_mass(businesses, "business_id", "review_count", "stars", "b")
    joined = rating_view(reviews).join(users, "user_id").join(biz, "business_id")
    prediction = F.try_divide(F.col("u_mass") + F.col("b_mass"), F.col("u_n") + F.col("b_n"))
    return joined.select("review_id", "user_id", "business_id", "label", prediction.alias("prediction"))


def rmse_with_epsilon(scored: DataFrame, epsilon: float = 0.0, label: str = "label",
                      prediction: str = "prediction") -> DataFrame:
    """One row: n_reviews scored and sqrt(sum of squared errors / (n + epsilon)), null when n is 0."""
    rows = drop_unscored(scored, prediction)
    sq = F.pow(F.col(label) - F.col(prediction), 2)
    agg = rows.agg(F.count(F.lit(1)).alias("n_reviews"), F.sum(sq).alias("_sse"))
    rmse = F.when(F.col("n_reviews") > 0, F.sqrt(F.try_divide(F.col("_sse"), F.col("n_reviews") + F.lit(epsilon))))
    return agg.select("n_reviews", rmse.alias("rmse"))


def regression_error(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """mse, rmse, mae and r2 of a scored table, one row per metric with the row count n.

    r2 is null when all labels are equal. Two aggregations: the label mean first, broadcast as one row.
    """
    rows = drop_unscored(scored, prediction).select(
        F.col(label).cast("double").alias("y"), F.col(prediction).cast("double").alias("p"))
    mean = rows.agg(F.avg("y").alias("_mean"), F.min("y").alias("_lo"), F.max("y").alias("_hi"))
    stats = rows.crossJoin(F.broadcast(mean)).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("y") - F.col("p"), 2)).alias("mse"),
        F.avg(F.abs(F.col("y") - F.col("p"))).alias("mae"),
        F.sum(F.pow(F.col("y") - F.col("p"), 2)).alias("_sse"),
        F.sum(F.pow(F.col("y") - F.col("_mean"), 2)).alias("_sst"),
        F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"),
    )
    r2 = F.when(F.col("_lo") < F.col("_hi"), F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    metrics = stats.select(
        "n",
        F.array(
            F.struct(F.lit("mse").alias("metric"), F.col("mse").alias("value")),
            F.struct(F.lit("rmse").alias("metric"), F.sqrt("mse").alias("value")),
            F.struct(F.lit("mae").alias("metric"), F.col("mae").alias("value")),
            F.struct(F.lit("r2").alias("metric"), r2.alias("value")),
        ).alias("_m"),
    )
    return metrics.select(F.inline("_m"), "n")


def rmse(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rmse over rows with a finite prediction."""
    rows = drop_unscored(scored, prediction)
    return rows.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("rmse"))


def with_split(df: DataFrame, key: str = "review_id", seed: int = 42, train_share: int = 70) -> DataFrame:
    """Add ``bucket`` (seeded md5 bucket of ``key``, 0-99) and ``split`` ('train' below ``train_share``)."""
    bucket = hash_bucket(key, seed)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < train_share, F.lit("train")).otherwise(F.lit("test")))


def global_mean_baseline(train: DataFrame, test: DataFrame, label: str = "label") -> DataFrame:
    """Predict the training mean for every test row: train_rows, test_rows, train_mean, rmse."""
    tr = train.agg(F.count(F.lit(1)).alias("train_rows"), F.avg(label).alias("train_mean"))
    scored = test.crossJoin(F.broadcast(tr.select("train_mean")))
    te = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col(label) - F.col("train_mean"), 2))).alias("rmse"),
    )
    return tr.crossJoin(te).select("train_rows", "test_rows", "train_mean", "rmse")


def clamp_rating(prediction: Column, lo: float = 1.0, hi: float = 5.0) -> Column:
    """Clamp to [lo, hi]; null and NaN stay as they are (drop them first)."""
    return F.when(prediction < lo, F.lit(lo)).when(prediction > hi, F.lit(hi)).otherwise(prediction)
