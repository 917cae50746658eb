"""Feature engineering for the boosted-tree rating model, as distributed joins and aggregations.

Small ranked lists (the top categories, the top check-in buckets) are built as one-row arrays whose length
is bounded by the parameter ``n`` and broadcast; everything that grows with the data is joined and grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import checkin_bucket
from revlens.operators.dedup import first_per_key
from revlens.operators.topk import top_n

VOTE_KINDS = ("useful", "funny", "cool")


# ---------------------------------------------------------------- categories

def top_categories(businesses: DataFrame, n: int = 10) -> DataFrame:
    """The n most frequent categories (rank, category, n_entries); ties by ascending category."""
    entries = businesses.select(F.explode("categories").alias("category")).where(F.col("category").isNotNull())
    counts = entries.groupBy("category").agg(F.count(F.lit(1)).alias("n_entries"))
    ranked = top_n(counts, [F.col("n_entries").desc(), F.col("category")], n, "rank")
    return ranked.select("rank", "category", "n_entries")


def ranked_list(ranked: DataFrame, rank_col: str, value_col: str, alias: str) -> DataFrame:
    """A one-row DataFrame holding ``value_col`` of a small ranked table as an array in rank order."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), F.col(value_col).alias("v"))))
    return ranked.agg(F.transform(pairs, lambda s: s["v"]).alias(alias))


def _with_sum(flags: Column) -> Column:
    return F.concat(flags, F.array(F.aggregate(flags, F.lit(0).cast("bigint"), lambda a, x: a + x)))


def category_flags(businesses: DataFrame, top: DataFrame, n: int = 10) -> DataFrame:
    """Per business n 0/1 flags (has top category i) and their sum; null or empty lists give zeros."""
    top_list = ranked_list(top, "rank", "category", "_top")
    joined = businesses.select("business_id", "categories").crossJoin(F.broadcast(top_list))
    flags = F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.when(
            (i < F.size("_top")) & F.coalesce(F.array_contains("categories", F.get(F.col("_top"), i)), F.lit(False)),
            F.lit(1),
        ).otherwise(F.lit(0)).cast("bigint"),
    )
    return joined.select("business_id", _with_sum(flags).alias("cates"))


def reviewed_pairs(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Distinct (user_id, business_id) of the reviews whose business has a business row."""
    pairs = reviews.select("user_id", "business_id").distinct()
    return pairs.join(businesses.select("business_id"), "business_id", "left_semi")


def user_category_profile(users: DataFrame, pairs: DataFrame, flags: DataFrame, n: int = 10) -> DataFrame:
    """Per user and top category, how many distinct reviewed businesses have it; then the non-zero count."""
    joined = pairs.join(flags, "business_id")
    sums = joined.groupBy("user_id").agg(*[F.sum(F.col("cates")[i]).alias(f"_c{i}") for i in range(n)])
    out = users.select("user_id").join(sums, "user_id", "left")
    slots = F.array(*[F.coalesce(F.col(f"_c{i}"), F.lit(0)).cast("bigint") for i in range(n)])
    nonzero = F.size(F.filter(slots, lambda x: x > 0)).cast("bigint")
    return out.select("user_id", F.concat(slots, F.array(nonzero)).alias("cates"))


def user_centroid(users: DataFrame, pairs: DataFrame, businesses: DataFrame) -> DataFrame:
    """Plain mean position of each user's distinct reviewed businesses and their number."""
    joined = pairs.join(businesses.select("business_id", "latitude", "longitude"), "business_id")
    agg = joined.groupBy("user_id").agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
                                        F.count(F.lit(1)).alias("loc_num"))
    out = users.select("user_id").join(agg, "user_id", "left")
    return out.select("user_id", "latitude", "longitude", F.coalesce("loc_num", F.lit(0)).alias("loc_num"))


# ---------------------------------------------------------------- votes

def first_review_per_pair(reviews: DataFrame) -> DataFrame:
    rows = reviews.select("business_id", "user_id", "review_id", "stars", *VOTE_KINDS,
                          F.struct("review_date", "review_id").alias("_order"))
    return first_per_key(rows, ["business_id", "user_id"], "_order").drop("_order")


def weighted_votes(first_pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Per business and vote kind: sum(w*v)/sum(w), w the author's profile votes of that kind (0 if sum(w)=0)."""
    w = users.select("user_id", *[F.col(k).alias(f"w_{k}") for k in VOTE_KINDS])
    joined = first_pairs.join(w, "user_id")
    agg = joined.groupBy("business_id").agg(
        *[F.sum(F.col(f"w_{k}") * F.col(k)).alias(f"_n_{k}") for k in VOTE_KINDS],
        *[F.sum(f"w_{k}").alias(f"_d_{k}") for k in VOTE_KINDS],
    )
    votes = F.array(*[F.coalesce(F.try_divide(F.col(f"_n_{k}").cast("double"), F.col(f"_d_{k}")), F.lit(0.0))
                      for k in VOTE_KINDS])
    return agg.select("business_id", votes.alias("votes"))


# ---------------------------------------------------------------- check-ins

def checkin_histogram(parsed: DataFrame) -> DataFrame:
    """Per business and non-empty weekly bucket, the sum of check-ins."""
    return (parsed.withColumn("bucket", checkin_bucket(F.col("day"), F.col("hour")))
            .groupBy("business_id", "bucket").agg(F.sum("checkins").alias("checkins")))


def top_buckets(parsed: DataFrame, n: int = 5) -> DataFrame:
    """The n buckets with the most entries (not check-ins), ties by ascending bucket: (rank, bucket)."""
    counts = (parsed.withColumn("bucket", checkin_bucket(F.col("day"), F.col("hour")))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("n_entries")))
    return top_n(counts, [F.col("n_entries").desc(), F.col("bucket")], n, "rank").select("rank", "bucket")


def top_checkin_buckets(parsed: DataFrame, businesses: DataFrame, n: int = 5) -> DataFrame:
    """Per business its histogram totals in the top n buckets, in rank order; 0 when absent."""
    hist = checkin_histogram(parsed)
    top_list = ranked_list(top_buckets(parsed, n), "rank", "bucket", "_top")
    slot = [F.sum(F.when(F.get(F.col("_top"), i) == F.col("bucket"), F.col("checkins"))).alias(f"_s{i}")
            for i in range(n)]
    per = hist.crossJoin(F.broadcast(top_list)).groupBy("business_id").agg(*slot)
    out = businesses.select("business_id").join(per, "business_id", "left")
    return out.select("business_id", F.array(*[F.coalesce(F.col(f"_s{i}"), F.lit(0)).cast("bigint")
                                               for i in range(n)]).alias("ckins"))


# ---------------------------------------------------------------- feature tables

def user_feature_table(users: DataFrame, businesses: DataFrame, reviews: DataFrame, n: int = 10) -> DataFrame:
    """One record per user: loc (centroid), profile votes, loc_num, avg_star, rev_num, category profile."""
    pairs = reviewed_pairs(reviews, businesses)
    flags = category_flags(businesses, top_categories(businesses, n), n)
    centroid = user_centroid(users, pairs, businesses)
    profile = user_category_profile(users, pairs, flags, n)
    base = users.select("user_id", F.array(*[F.col(k) for k in VOTE_KINDS]).alias("votes"),
                        F.col("average_stars").alias("avg_star"), F.col("review_count").alias("rev_num"))
    out = base.join(centroid, "user_id").join(profile, "user_id")
    return out.select("user_id", F.array("latitude", "longitude").alias("loc"), "votes", "loc_num", "avg_star",
                      "rev_num", "cates")


def business_feature_table(businesses: DataFrame, users: DataFrame, reviews: DataFrame, parsed: DataFrame,
                           n_categories: int = 10, n_buckets: int = 5) -> DataFrame:
    """One record per business: loc, weighted votes, avg_star, category flags, open, rev_num, check-in buckets."""
    flags = category_flags(businesses, top_categories(businesses, n_categories), n_categories)
    votes = weighted_votes(first_review_per_pair(reviews), users)
    ckins = top_checkin_buckets(parsed, businesses, n_buckets)
    base = businesses.select(
        "business_id", F.array("latitude", "longitude").alias("loc"), F.col("stars").alias("avg_star"),
        F.when(F.coalesce("is_open", F.lit(0)) == 0, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("open"),
        F.col("review_count").alias("rev_num"))
    zero_votes = F.array(*[F.lit(0.0)] * len(VOTE_KINDS))
    out = base.join(votes, "business_id", "left").join(flags, "business_id").join(ckins, "business_id")
    return out.select("business_id", "loc", F.coalesce("votes", zero_votes).alias("votes"), "avg_star", "cates",
                      "open", "rev_num", "ckins")


# ---------------------------------------------------------------- vectors

def _clean(values: Column, drop_negative: bool) -> Column:
    def one(x):
        x = F.coalesce(x.cast("double"), F.lit(0.0))
        small = (x <= 0.001) if drop_negative else (F.abs(x) <= 0.001)
        return F.when(small, F.lit(0.0)).otherwise(x)

    return F.transform(values, one)


def user_vector(features: DataFrame, drop_negative: bool = False) -> Column:
    """19 values: loc (2), votes (3), loc_num, avg_star, rev_num, cates (11)."""
    scalars = F.array(F.col("loc_num").cast("double"), F.col("avg_star").cast("double"),
                      F.col("rev_num").cast("double"))
    return _clean(F.concat(F.col("loc").cast("array<double>"), F.col("votes").cast("array<double>"), scalars,
                           F.col("cates").cast("array<double>")), drop_negative)


def business_vector(features: DataFrame, drop_negative: bool = False) -> Column:
    """23 values: loc (2), votes (3), avg_star, cates (11), rev_num, ckins (5); open is not a model input."""
    return _clean(F.concat(F.col("loc").cast("array<double>"), F.col("votes").cast("array<double>"),
                           F.array(F.col("avg_star").cast("double")), F.col("cates").cast("array<double>"),
                           F.array(F.col("rev_num").cast("double")), F.col("ckins").cast("array<double>")),
                  drop_negative)


def feature_vectors(user_features: DataFrame, business_features: DataFrame,
                    drop_negative: bool = False) -> DataFrame:
    """(side, id, features) for both sides."""
    u = user_features.select(F.lit("user").alias("side"), F.col("user_id").alias("id"),
                             user_vector(user_features, drop_negative).alias("features"))
    b = business_features.select(F.lit("business").alias("side"), F.col("business_id").alias("id"),
                                 business_vector(business_features, drop_negative).alias("features"))
    return u.unionByName(b)


def training_rows(ratings: DataFrame, user_features: DataFrame, business_features: DataFrame,
                  drop_negative: bool = False) -> DataFrame:
    """Each rating with the user's 19 values followed by the business's 23: (review_id, label, features)."""
    u = user_features.select("user_id", user_vector(user_features, drop_negative).alias("_u"))
    b = business_features.select("business_id", business_vector(business_features, drop_negative).alias("_b"))
    joined = ratings.select("review_id", "user_id", "business_id", "stars").join(u, "user_id").join(b, "business_id")
    return joined.select("review_id", F.col("stars").cast("double").alias("label"),
                         F.concat("_u", "_b").alias("features"))
