"""Jobs that write derived tables from the history without modifying the main tables."""

from pyspark.sql import DataFrame

from pinfold.operators import timeline
from pinfold.operators.promotion import DEFAULT_PROMOTION, PromotionSettings, compact
from pinfold.sources.tables import Warehouse


def compact_history(
    warehouse: Warehouse, settings: PromotionSettings = DEFAULT_PROMOTION
) -> DataFrame:
    """Write the history rows that are still promotion candidates, at most two per place."""
    return warehouse.derived("compact_history").replace(
        compact(warehouse.history.read(), settings)
    )


def place_versions(
    warehouse: Warehouse, settings: PromotionSettings = DEFAULT_PROMOTION
) -> DataFrame:
    """Write every version of each place's best record, with its validity period."""
    versions = timeline.place_versions(warehouse.history.read(), settings)
    return warehouse.derived("place_versions").replace(versions)


def replayed_places(
    warehouse: Warehouse, settings: PromotionSettings = DEFAULT_PROMOTION
) -> DataFrame:
    """Write what ``valid_places`` would contain if promotion had run after every archive."""
    history = warehouse.history.read()
    lookup = warehouse.lookup.read()
    replayed = timeline.replay_promotions(history, lookup, settings)
    return warehouse.derived("replayed_places").replace(replayed)
