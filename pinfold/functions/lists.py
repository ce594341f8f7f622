"""Types and priorities of an owner's place lists. Tables store the list in the ``type`` column."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

SAVED = "saved"
FAVOURITE = "favourite"
WISHLIST = "wishlist"

# The title of each list in an export, and the archive members that contain the lists.
LIST_TITLES = {
    "Saved Places": SAVED,
    "Favourite places": FAVOURITE,
    "Want to go": WISHLIST,
}
LIST_MEMBERS = ("Saved Places.json", "Favourite places.csv", "Want to go.csv")

# Owners also save favourite and wishlist places to get their coordinates, so "saved" ranks last.
LIST_PRIORITY = (FAVOURITE, WISHLIST, SAVED)


def list_type(file_name: Column) -> Column:
    """Return the type of the first list whose title occurs in the file name, else null."""
    return coalesce(
        *[when(file_name.contains(title), kind) for title, kind in LIST_TITLES.items()]
    )


def list_priority(kind: Column, priority: Sequence[str] = LIST_PRIORITY) -> Column:
    """Return a list's 1-based rank in ``priority``. All other lists tie for the next rank."""
    ranks = [when(kind == name, rank) for rank, name in enumerate(priority, start=1)]
    return coalesce(*ranks, lit(len(priority) + 1))
