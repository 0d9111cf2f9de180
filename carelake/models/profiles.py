"""Hospital profile models: quality rating prediction and peer group clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    log1p,
    pmod,
    stddev_pop,
    struct,
    xxhash64,
)

from carelake.functions.measures import has_adult_usage, ratio, sum_or_zero
from carelake.functions.text import plain
from carelake.models.fitting import (
    clamp,
    with_out_of_fold_predictions,
    fit_linear,
    assign_fold,
)
from carelake.operators.keyed import last_per_key
from carelake.schema import (
    ADULT_BEDS,
    ADULT_USED,
    COVID_BEDS,
    EMERGENCY,
    HOSPITAL_PK,
    ICU_BEDS,
    ICU_USED,
    OWNERSHIP,
    PEDIATRIC_BEDS,
    PEDIATRIC_USED,
    RATING,
    RELEASE_DATE,
)
from carelake.sources.scratch import checkpoint

WORST_RATING, BEST_RATING = 1.0, 5.0

_CAPACITY_SHARES = {
    "adult_usage": (ADULT_USED, ADULT_BEDS),
    "pediatric_usage": (PEDIATRIC_USED, PEDIATRIC_BEDS),
    "icu_usage": (ICU_USED, ICU_BEDS),
    "icu_share": (ICU_BEDS, ADULT_BEDS),
    "covid_share": (COVID_BEDS, ADULT_BEDS),
}
# Ownership is free text, so it is hashed into a fixed number of indicator features.
_OWNERSHIP_HASH_BUCKETS = 32


def predict_rating(
    logistics_df: DataFrame, quality_df: DataFrame, num_folds: int = 5
) -> DataFrame:
    """Predict a rating for every reporting hospital from its capacity metrics and ownership.

    Predictions are out-of-fold: each fold is scored by a model trained on the other folds, so a
    hospital's own rating never leaks into its estimate.
    """
    # Cap each record's ratios first, so that a misplaced decimal point cannot dominate the mean.
    capacity_df = logistics_df.groupBy(HOSPITAL_PK).agg(
        avg(log1p(F.abs(ADULT_BEDS))).alias("log_beds"),
        *(
            avg(clamp(ratio(numerator, denominator), 0.0, 1.2)).alias(name)
            for name, (numerator, denominator) in _CAPACITY_SHARES.items()
        ),
    )
    numeric_cols = ["log_beds", *_CAPACITY_SHARES, EMERGENCY]
    features = {
        **{f"{name}_value": f"nvl(double({name}), 0D)" for name in numeric_cols},
        **{f"{name}_unknown": f"double({name} IS NULL)" for name in numeric_cols},
        **{
            f"owner_{bucket}": f"double(owner = {bucket})"
            for bucket in range(_OWNERSHIP_HASH_BUCKETS)
        },
    }
    features_df = checkpoint(
        capacity_df.join(
            last_per_key(quality_df, [HOSPITAL_PK], RELEASE_DATE), HOSPITAL_PK, "left"
        )
        .withColumn("owner", pmod(xxhash64(plain(OWNERSHIP)), _OWNERSHIP_HASH_BUCKETS))
        .selectExpr(
            HOSPITAL_PK,
            f"{RATING} AS latest_rating",
            *(f"{expr} AS {name}" for name, expr in features.items()),
        )
        .withColumn("fold", assign_fold(HOSPITAL_PK, num_folds))
    )

    def fit(train_df: DataFrame) -> Column:
        rated_df = train_df.filter(
            col("latest_rating").between(WORST_RATING, BEST_RATING)
        )
        default_rating = lit((WORST_RATING + BEST_RATING) / 2)
        return fit_linear(
            rated_df, list(features), "latest_rating", untrained=default_rating
        )

    return with_out_of_fold_predictions(features_df, num_folds, fit, "estimate").select(
        HOSPITAL_PK,
        "latest_rating",
        clamp(col("estimate"), WORST_RATING, BEST_RATING).alias("estimated_rating"),
    )


def cluster_hospitals(
    logistics_df: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster hospitals with k-means on standardized size, occupancy, ICU share and COVID load."""
    shares = {
        "adult_usage": ADULT_USED,
        "icu_share": ICU_BEDS,
        "covid_share": COVID_BEDS,
    }
    profiles_df = checkpoint(
        logistics_df.filter(has_adult_usage())
        .groupBy(HOSPITAL_PK)
        .agg(
            ratio(F.sum(ADULT_BEDS), count("*")).alias("mean_beds"),
            *(
                ratio(sum_or_zero(m), F.sum(ADULT_BEDS)).alias(name)
                for name, m in shares.items()
            ),
        )
    )
    features = [log("mean_beds"), *map(col, shares)]
    stats = profiles_df.select(
        *(struct(avg(c), stddev_pop(c)) for c in features)
    ).first()
    z_scores = [
        (c - mean) / stddev for c, (mean, stddev) in zip(features, stats) if stddev
    ]
    if not z_scores:
        return profiles_df.withColumn("peer_group", lit(0))
    features_df = profiles_df.withColumn("features", array_to_vector(array(*z_scores)))
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.02, predictionCol="peer_group"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
