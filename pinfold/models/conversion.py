"""Predict which wishlist places will become favourites.

The model is trained on a snapshot taken one horizon before the cutoff, whose outcomes are known by
the cutoff. This prevents data dated at or after the cutoff from leaking into a score.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    log,
    split,
    when,
)

from pinfold.functions.lists import FAVOURITE, SAVED, WISHLIST
from pinfold.functions.text import fold_name
from pinfold.functions.times import MILLIS_PER_DAY, start_of_day
from pinfold.operators.keyed import join_summary
from pinfold.schemas import PLACE
from pinfold.sources.storage import checkpoint

HORIZON_DAYS = 365

_WORD_BUCKETS = 1 << 12
# Prior rate and pseudo-count, used to smooth the rates of owners with few wishlist places.
_PRIOR_RATE, _PRIOR_WISHES = 0.1, 5
_REGULARIZATION_STRENGTH = 2.0
_MAX_ITERATIONS = 15
# Summation order in training is non-deterministic, so further digits would vary between runs.
_SCORE_DIGITS = 6


def score_wishes(
    history: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return a 0-1 ``score`` for each place wishlisted but never a favourite before ``cutoff``."""
    cutoff_ms = start_of_day(cutoff)
    train_cutoff_ms = cutoff_ms - horizon_days * MILLIS_PER_DAY
    observed = history.where(col("created_at") < cutoff_ms)
    examples = checkpoint(
        with_outcome(
            _assemble_features(
                _build_unconverted_wishlist_features(observed, train_cutoff_ms)
            ),
            observed,
            train_cutoff_ms,
        )
    )
    candidates = _assemble_features(
        _build_unconverted_wishlist_features(observed, cutoff_ms)
    )

    total, conversions = examples.agg(count("*"), count_if("became_favourite")).first()
    if conversions in (0, total):
        base_rate = _smoothed_rate(lit(conversions), lit(total))
        return candidates.select(*PLACE, base_rate.alias("score"))

    # Leave features unscaled so that regularisation shrinks rare words more than common ones.
    regression = LogisticRegression(
        regParam=_REGULARIZATION_STRENGTH / total,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    model = regression.fit(
        examples.withColumn("label", col("became_favourite").cast("double"))
    )
    score = F.round(vector_to_array(col("probability"))[1], _SCORE_DIGITS)
    return model.transform(candidates).select(*PLACE, score.alias("score"))


def with_outcome(places: DataFrame, history: DataFrame, since_ms: int) -> DataFrame:
    """Add whether each place ``became_favourite`` at or after ``since_ms`` (epoch milliseconds)."""
    outcomes = history.where(
        (col("type") == FAVOURITE) & (col("created_at") >= since_ms)
    )
    favourites = (
        outcomes.select(*PLACE).distinct().withColumn("became_favourite", lit(True))
    )
    return places.join(favourites, PLACE, "left").fillna(False, ["became_favourite"])


def _smoothed_rate(successes: Column, trials: Column) -> Column:
    return (successes + _PRIOR_RATE * _PRIOR_WISHES) / (trials + _PRIOR_WISHES)


def _assemble_features(places: DataFrame) -> DataFrame:
    """Assemble each place's numeric columns and hashed name tokens into a ``features`` vector."""
    numeric_columns = [name for name in places.columns if name not in (*PLACE, "words")]
    hasher = HashingTF(
        inputCol="words", outputCol="hashed", numFeatures=_WORD_BUCKETS, binary=True
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_columns, "hashed"], outputCol="features"
    )
    encoded = assembler.transform(hasher.transform(places)).select(*PLACE, "features")
    # Clear the assembler's per-bucket metadata, which would otherwise be serialised with each task.
    return encoded.withMetadata("features", {})


def _build_unconverted_wishlist_features(
    history: DataFrame, as_of_ms: int
) -> DataFrame:
    """Build features for each place wishlisted but never a favourite before ``as_of_ms``."""

    def when_list_type(list_type: str, column: str = "created_at") -> Column:
        return when(col("type") == list_type, col(column))

    def years_since(time_column: str) -> Column:
        days = (as_of_ms - col(time_column).cast("double")) / MILLIS_PER_DAY
        return least(days / 365, lit(1.0)).alias(f"years_since_{time_column}")

    places = checkpoint(
        history.where(col("created_at") < as_of_ms)
        .groupBy(*PLACE)
        .agg(
            F.min(when_list_type(WISHLIST)).alias("first_wished"),
            F.max(when_list_type(WISHLIST)).alias("last_wished"),
            F.max(when_list_type(WISHLIST, "name")).alias("name"),
            F.min(when_list_type(FAVOURITE)).alias("first_favourite"),
            F.max(when_list_type(SAVED)).alias("last_saved"),
            F.max("created_at").alias("last_seen"),
        )
    )
    conversions = count_if(col("first_favourite") > col("first_wished"))
    owner_stats = places.groupBy("owner_id").agg(
        F.max("last_seen").alias("last_export"),
        log(_smoothed_rate(conversions, count("first_wished"))).alias(
            "owner_conversion"
        ),
        _smoothed_rate(count("first_favourite"), count("*")).alias(
            "owner_favourite_share"
        ),
    )
    is_unconverted = col("first_wished").isNotNull() & col("first_favourite").isNull()
    return join_summary(places.where(is_unconverted), owner_stats, "owner_id").select(
        *PLACE,
        split(fold_name(coalesce("name", lit(""))), r"[\s\p{Punct}]+").alias("words"),
        (col("last_wished") == col("last_export")).alias("still_wished"),
        col("last_saved").isNotNull().alias("also_saved"),
        years_since("first_wished"),
        years_since("last_export"),
        "owner_conversion",
        "owner_favourite_share",
    )
