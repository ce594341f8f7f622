"""Summary statistics and rankings for the full history and the published places."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    desc,
    explode,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    xxhash64,
    year,
)

from pinfold.functions.lists import LIST_PRIORITY
from pinfold.functions.times import utc_month
from pinfold.operators.keyed import descending_key, first_by

# 2**14 registers give a standard error of 0.8 percent.
_HLL_LOG_REGISTERS = 14
# With 12 / min_share counters, the frequency sketch's error is less than min_share / 4.
_SKETCH_COUNTERS_PER_SHARE = 12
_SKETCH_MERGE_TASKS = 256


def get_top_places(
    valid: DataFrame, list_types: Sequence[str] = LIST_PRIORITY, limit: int = 100
) -> DataFrame:
    """Return the top places on each list by owner count, with their most common name."""
    most_common_name = first_by(
        [descending_key("owners"), "name"], where=col("name") != ""
    )["name"]
    rank_window = Window.partitionBy("type").orderBy(desc("owners"), "cid")
    rank = row_number().over(rank_window).alias("place_rank")
    # Spark applies the rank limit in each task first, so few rows are shuffled per list.
    return (
        valid.where(col("type").isin(list(list_types)))
        .groupBy("type", "cid", "name")
        .agg(count("*").alias("owners"))
        .groupBy("type", "cid")
        .agg(most_common_name.alias("name"), F.sum("owners").alias("owners"))
        .select("type", rank, "cid", "name", "owners")
        .where(col("place_rank") <= limit)
    )


def distinct_places(history: DataFrame) -> DataFrame:
    """Estimate distinct places and owners per list and month, with list totals as month ``all``.

    The totals merge the monthly HyperLogLog sketches, so the history is scanned only once.
    """
    keys = {"places": xxhash64("cid"), "owners": col("owner_id")}
    monthly = history.groupBy(
        "type", utc_month(col("created_at")).alias("first_day")
    ).agg(
        count("*").alias("history_rows"),
        *[
            hll_sketch_agg(key, _HLL_LOG_REGISTERS).alias(name)
            for name, key in keys.items()
        ],
    )
    month = format_string("%04d-%02d", year("first_day"), F.month("first_day"))
    return (
        monthly.withColumn("month", explode(array(month, lit("all"))))
        .groupBy("type", "month")
        .agg(
            F.sum("history_rows").alias("history_rows"),
            *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in keys],
        )
    )


def estimate_list_size_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the number of places per archive for each list type."""
    sizes = percentile_approx("count", [percentile / 100 for percentile in percentiles])
    pairs = arrays_zip(lit(list(percentiles)).alias("pct"), "list_size")
    return (
        history.groupBy("archive_id", "type")
        .count()
        .groupBy("type")
        .agg(count("*").alias("lists"), sizes.alias("list_size"))
        .select("type", "lists", inline(pairs))
        .select("type", "pct", "lists", "list_size")
    )


def find_frequent_places(history: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find every cid with at least ``min_share`` of all rows, and none with less than half of that.

    Each task keeps a fixed number of counters, which avoids a shuffle by cid. Sketches are merged
    in two stages, so the final task stays small regardless of the number of input tasks.
    """
    num_counters = int(_SKETCH_COUNTERS_PER_SHARE / min_share)
    # Spark cannot combine zero sketches, so group by a constant to get no rows for empty input.
    merged = (
        history.withColumn("merge_task", spark_partition_id() % _SKETCH_MERGE_TASKS)
        .groupBy("merge_task")
        .agg(
            expr(f"approx_top_k_accumulate(cid, {num_counters})").alias("sketch"),
            count("*").alias("total_rows"),
        )
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("total_rows").alias("total_rows"),
        )
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})")
    return (
        merged.select(inline(top_k), "total_rows")
        .where(col("count") >= 0.75 * min_share * col("total_rows"))
        .select(
            col("item").alias("cid"), col("count").alias("estimated_rows"), "total_rows"
        )
    )
