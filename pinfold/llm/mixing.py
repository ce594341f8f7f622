"""Mix sources by converting weights to token targets, sampling rates and integer copy counts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from pinfold.llm.balancing import solve_sampling_rates
from pinfold.llm.frames import (
    checkpoint_narrow_rows,
    hash_row,
    with_exclusive_running_total,
    get_unused_column_name,
)
from pinfold.operators.keyed import broadcast_if_small
from pinfold.operators.ordered import number_rows


@dataclass(frozen=True)
class MixSettings:
    """``max_copies`` caps the copies per document; ``seed`` determines which get an extra copy.

    Each entry in ``means`` pairs a numeric column with its required token-weighted mean in the mix,
    such as ``(F.col("lang") == "en", 0.5)``. Null and NaN values in these columns count as 0.
    """

    max_copies: int = 3
    means: Sequence[tuple[Column, float]] = ()
    tolerance: float = 1e-6
    seed: int = 0


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def compute_source_sizes(
    documents: DataFrame, size: Column, source_column: str = "source"
) -> DataFrame:
    """Sum document sizes as ``source_size`` for each ``source``, including null."""
    by_source = documents.groupBy(col(source_column).alias("source"))
    return checkpoint_narrow_rows(
        by_source.agg(F.sum(_sanitize_size(size)).alias("source_size"))
    )


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each source a ``weight`` round-robin, in code point order with nulls last."""
    numbered = number_rows(sources, [asc_nulls_last("source")], "weight")
    weight_index = ((col("weight") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    )


def with_capped_targets(
    sources: DataFrame, max_copies: int = 3, fraction: float = 1.0
) -> DataFrame:
    """Add a ``target`` per source, allocating ``fraction`` of the total size by ``weight``.

    Targets are capped at ``max_copies`` times ``source_size``. The excess is redistributed to the
    other sources until none exceeds its cap. A null or negative weight counts as 0.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_copies)
    scale, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * scale >= cap
        capped_count, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(col("source_size") * fraction - when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(weight * scale, cap))
        scale = max(scale, remaining_budget / uncapped_weight)
        prev_capped_count = capped_count


def with_copy_counts(
    documents: DataFrame,
    targets: DataFrame,
    size: Column,
    settings: MixSettings = MixSettings(),
    source_column: str = "source",
    output_column: str = "copies",
) -> DataFrame:
    """Add per-row copy counts as ``output_column`` so that each ``source`` meets its ``target``.

    Documents with the same source and ``means`` column values form a cell (stratum) with a single
    sampling rate. Each gets ``floor(rate)`` copies. Extra copies are then assigned in row hash
    order until the cell reaches its token target, to within one document. The texts are not
    shuffled as long as the number of cells is small.

    Null is treated as a regular source, and sources without a target get no copies. A null or
    negative size counts as 0. Identical rows get the same count. An existing ``output_column`` is
    overwritten.
    """
    group = _group(col(source_column))
    centred_features = [
        nanvl(coalesce(value.cast("double"), lit(0.0)), lit(0.0)) - mean
        for value, mean in settings.means
    ]
    features = array(*centred_features).cast("array<double>")
    cell_key = xxhash64(group, features)
    sample_key = xxhash64(hash_row(documents), lit(settings.seed))
    hashed_rows = checkpoint_narrow_rows(
        documents.select(cell_key, group, features, sample_key, _sanitize_size(size))
        .toDF("cell", "group", "features", "draw", "size")
        .groupBy("cell", "group", "features", "draw")
        .agg(F.sum("size").alias("size"))
    )
    cells = checkpoint_narrow_rows(
        hashed_rows.groupBy("cell", "group", "features").agg(
            F.sum("size").alias("size")
        )
    )
    group_targets = targets.groupBy(_group(col("source")).alias("group")).agg(
        coalesce(F.max("target").cast("double"), lit(0.0)).alias("target")
    )
    rates = solve_sampling_rates(
        cells,
        group_targets,
        len(centred_features),
        settings.max_copies,
        settings.tolerance,
    )

    plan = col(
        plan_column := get_unused_column_name(documents, f"{output_column}_plan")
    )
    plans = _round_rates(
        hashed_rows,
        checkpoint_narrow_rows(rates.select("cell", "size", "rate")),
        settings,
    )
    plan_lookup = broadcast_if_small(
        checkpoint_narrow_rows(plans.select(struct("*").alias(plan_column)))
    )
    copies = plan["whole"] + when(sample_key <= plan["last_draw"], 1).otherwise(0)
    with_plan = documents.join(plan_lookup, cell_key == plan["cell"], "left")
    return with_plan.withColumn(
        output_column, coalesce(copies, lit(0)).cast("int")
    ).drop(plan_column)


def mix_documents(
    documents: DataFrame,
    targets: DataFrame,
    size: Column,
    settings: MixSettings = MixSettings(),
    source_column: str = "source",
) -> DataFrame:
    """Build the mix by repeating each row, unchanged, according to ``with_copy_counts``."""
    copies_column = get_unused_column_name(documents, "copies")
    with_counts = with_copy_counts(
        documents, targets, size, settings, source_column, copies_column
    )
    repeats = explode(array_repeat(lit(0), col(copies_column)))
    return with_counts.withColumn(copies_column, repeats).drop(copies_column)


def _sanitize_size(size: Column) -> Column:
    return greatest(size.cast("long"), lit(0))


def _group(source: Column) -> Column:
    """Hash the source to a numeric key so that the group and cell tables have fixed-width rows."""
    return xxhash64(source.cast("string"))


def _round_rates(
    hashed_rows: DataFrame, rates: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each cell's base copy count (``whole``) and extra-copy hash cutoff (``last_draw``)."""
    base_copies = floor("rate")
    remainders = rates.select(
        "cell", ((col("rate") - base_copies) * col("size")).alias("owed")
    )
    # Single-cell sources round to nearest. Many small cells need stochastic rounding to avoid bias.
    rounding_threshold = (
        xxhash64("cell", lit(settings.seed)) / 2.0**64 + 0.5 if settings.means else 0.5
    )
    cutoffs = (
        with_exclusive_running_total(
            hashed_rows.select("cell", "draw", "size"),
            "cell",
            "draw",
            col("size"),
            "before",
        )
        .join(broadcast_if_small(remainders), "cell")
        .where(col("before") + col("size") * rounding_threshold < col("owed"))
        .groupBy("cell")
        .agg(F.max("draw").alias("last_draw"))
    )
    return rates.join(cutoffs, "cell", "left").select(
        "cell", base_copies.alias("whole"), "last_draw"
    )
