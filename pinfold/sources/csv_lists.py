"""CSV export with one dataset per list, for import into another database."""

from fnmatch import fnmatchcase
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pinfold.functions.lists import FAVOURITE, SAVED, WISHLIST
from pinfold.session import run_concurrently
from pinfold.sources.storage import Folder

# Maps each output name to its list type.
EXPORTED_LISTS = {"favourites": FAVOURITE, "saved": SAVED, "wishlist": WISHLIST}

_COLUMNS = {
    "cid": "string",
    "lat": "double",
    "lon": "double",
    "name": "string",
    "owner_id": "long",
}
_PART_NAMES = f"part-{'[0-9]' * 6}.csv"
# By default Spark escapes quotes with a backslash and trims values; RFC 4180 does neither.
_RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def select_list(valid_df: DataFrame, list_type: str) -> DataFrame:
    """Filter places by list type and select the export columns."""
    coord_cols = [col("latitude").alias("lat"), col("longitude").alias("lon")]
    return valid_df.where(col("type") == list_type).select(
        "cid", *coord_cols, "name", "owner_id"
    )


def write_lists(valid_df: DataFrame, folder: str) -> str:
    """Export each list to ``<folder>/<list>/part-<n>.csv``, and return the folder.

    All three lists are fully staged before they overwrite the previous export. No part files are
    deleted: stale ones are truncated to the header row.
    """
    export_dir = Folder(valid_df.sparkSession, folder)
    with export_dir.staging() as staging:

        def write_list(name: str, list_type: str) -> None:
            select_list(valid_df, list_type).write.csv(
                (staging / name).location, **_RFC_4180_OPTIONS
            )

        run_concurrently(
            export_dir.spark,
            *[partial(write_list, *item) for item in EXPORTED_LISTS.items()],
        )
        commits = [
            partial(_replace_parts, export_dir / name, staging / name)
            for name in EXPORTED_LISTS
        ]
        run_concurrently(export_dir.spark, *commits)
    return folder


def _replace_parts(output: Folder, written: Folder) -> None:
    output.make()
    stale_parts = {
        part for part in output.children() if fnmatchcase(part.name, _PART_NAMES)
    }
    staged_parts = [
        part for part in written.children() if part.name.startswith("part-")
    ]
    for index, part in enumerate(staged_parts):
        target = output / f"part-{index:06d}.csv"
        part.move_file(target)
        stale_parts.discard(target)
    for part in stale_parts:
        part.write_text(",".join(_COLUMNS) + "\n")


def read_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported lists in ``folder`` into one DataFrame with a ``list_name`` column."""
    export_dir = Folder(spark, folder)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMNS.items())
    options = {**_RFC_4180_OPTIONS, "multiLine": True, "pathGlobFilter": _PART_NAMES}

    def read_list(name: str) -> DataFrame:
        df = spark.read.csv((export_dir / name).location, schema, **options)
        return df.select(lit(name).alias("list_name"), "*")

    # Spark reads empty strings as null. The export has no nulls, so it is safe to restore them.
    return reduce(DataFrame.union, map(read_list, EXPORTED_LISTS)).fillna(
        "", ["cid", "name"]
    )
