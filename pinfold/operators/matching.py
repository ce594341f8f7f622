"""Repair malformed place ids and match name-only records to known places."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    floor,
    left,
    levenshtein,
    lit,
    md5,
    right,
    sequence,
    substr,
    transform,
    when,
    xxhash64,
)

from pinfold.functions.identifiers import is_well_formed_cid, repaired_cid
from pinfold.functions.text import fold_name
from pinfold.operators.keyed import (
    descending_key,
    first_by,
    deduplicate_by_key,
    join_summary,
    prefilter_by_keys,
)
from pinfold.schemas import PLACE, TableSpec
from pinfold.sources.storage import checkpoint

MIN_NEAR_MATCH_LENGTH = 5

# Section counts for the first and later splits of a name, and the length at which splitting stops.
_FIRST_SECTIONS = 5
_FURTHER_SECTIONS = 24
_SHORT_SECTION = 64


def find_malformed_cids(history: DataFrame) -> DataFrame:
    """Return each owner's malformed cids, the repaired cid, and whether the owner also has it."""
    cid = col("cid")
    malformed = (
        history.where(~is_well_formed_cid(cid))
        .groupBy(*PLACE)
        .agg(count("*").alias("history_rows"))
        .withColumn("repaired_cid", repaired_cid(cid))
    )
    owner_cids = history.select("owner_id", cid.alias("repaired_cid")).distinct()
    return (
        malformed.join(
            owner_cids.withColumn("held", lit(True)),
            ["owner_id", "repaired_cid"],
            "left",
        )
        .withColumn("splits_place", col("held").isNotNull())
        .select(*PLACE, "history_rows", "repaired_cid", "splits_place")
    )


def get_repairable_rows(df: DataFrame) -> DataFrame:
    """Return rows whose malformed id starts with a digit, with ``old_cid`` and a repaired ``cid``."""
    cid_cols = {"old_cid": col("cid"), "cid": repaired_cid(col("cid"))}
    return df.where(_is_repairable()).withColumns(cid_cols)


def merge_repaired(
    df: DataFrame, repaired: DataFrame, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Return the table with ``repaired`` rows merged in, and the dropped rows with their old cids.

    On a key conflict, keep the row whose cid was already clean, or else the smallest ``old_cid``.
    As long as there are few repaired rows, only the clean rows that match them are shuffled.
    """
    clean = df.where(~_is_repairable())
    old_key = [*spec.key, "old_cid"]
    existing = prefilter_by_keys(clean, repaired, spec.key)
    deduplicated = deduplicate_by_key(repaired, spec.key, ["old_cid"])
    new_rows = checkpoint(deduplicated.join(existing, spec.key, "left_anti"))
    duplicates = repaired.join(new_rows, old_key, "left_anti").withColumn(
        "cid", col("old_cid")
    )
    return clean.union(new_rows.select(*spec.columns)), duplicates.select(*spec.columns)


def _is_repairable() -> Column:
    return col("cid").rlike(r"\A[0-9]") & ~is_well_formed_cid(col("cid"))


def _normalized_names(history: DataFrame, *columns: str) -> DataFrame:
    """Return the normalized name (``folded``) and ``columns`` once per spelling, not per archive."""
    spellings = history.select("name", *columns).distinct()
    return spellings.select(fold_name("name").alias("folded"), *columns)


def match_by_name(records: DataFrame, history: DataFrame) -> DataFrame:
    """Suggest a ``cid`` for each record (``owner_id``, ``name``) that shares a name with a place.

    Prefers places that the record's owner has under that name, then the one with the most owners.
    Records without a candidate are dropped. To avoid join fan-out, the best candidate is selected
    once per name, and once per name and owner, before joining to the records.
    """
    queries = checkpoint(
        records.withColumn("folded", fold_name("name")).where(col("folded") != "")
    )
    query_names = queries.select("folded").distinct()
    candidates = checkpoint(
        join_summary(_normalized_names(history, *PLACE), query_names, "folded")
    )
    owner_counts = candidates.groupBy("folded", "cid").agg(
        count_distinct("owner_id").alias("owners")
    )
    best_cid = first_by([descending_key("owners"), "cid"])["cid"]
    best_overall = owner_counts.groupBy("folded").agg(
        best_cid.alias("overall_cid"), count("*").alias("candidates")
    )
    best_per_owner = (
        join_summary(candidates, owner_counts, ["folded", "cid"])
        .groupBy("folded", "owner_id")
        .agg(best_cid.alias("own_cid"))
    )
    return (
        queries.transform(join_summary, best_overall, "folded")
        .transform(join_summary, best_per_owner, ["folded", "owner_id"], "left")
        .select(
            *[name for name in records.columns if name != "cid"],
            coalesce("own_cid", "overall_cid").alias("cid"),
            "candidates",
            col("own_cid").isNotNull().alias("is_own"),
        )
    )


def find_near_matches(
    records: DataFrame, history: DataFrame, min_length: int = MIN_NEAR_MATCH_LENGTH
) -> DataFrame:
    """Find all known names at edit distance 1 from each record name that has no exact match.

    A single edit changes one ``section`` of a name and preserves its ``outline``, a hash of the
    surrounding text used as a blocking key. Sections are subdivided only while the other side has
    the same outline, so the cost is roughly linear in the length of a name.
    """
    meets_min_length = F.length("name") >= min_length
    normalized = checkpoint(_normalized_names(history, "cid"))
    known = normalized.withColumnRenamed("folded", "name").where(meets_min_length)
    unmatched = checkpoint(
        records.select(fold_name("name").alias("name"))
        .where(meets_min_length)
        .subtract(known.select("name").distinct())
    )
    unmatched_sections = _init_sections(unmatched, [-1, 0, 1])
    known_sections = _init_sections(known, [0])
    num_sections = _FIRST_SECTIONS
    while True:
        unmatched_sections, known_sections = _refine_sections(
            unmatched_sections, known_sections, num_sections
        )
        if not known_sections.where(col("length") > _SHORT_SECTION).count():
            break
        num_sections = _FURTHER_SECTIONS

    # Force a merge join: Spark sizes the exploded keys by their few input names and would broadcast.
    pairs = checkpoint(
        _generate_edit_keys(unmatched_sections, "lost", "known")
        .join(
            _generate_edit_keys(known_sections, "known", "lost").hint("merge"),
            ["outline", "edit"],
        )
        .where(levenshtein("lost_section", "known_section") == 1)
        .select("lost_id", "known_id")
        .distinct()
    )
    unmatched_names = unmatched.select(
        md5("name").alias("lost_id"), col("name").alias("lost_name")
    )
    known_names = known.select(md5("name").alias("known_id"), col("name"), "cid")
    candidates = (
        prefilter_by_keys(known_names, pairs, ["known_id"])
        .groupBy("known_id", col("name").alias("known_name"))
        .agg(count_distinct("cid").alias("candidates"), F.min("cid").alias("cid"))
    )
    matches = join_summary(
        pairs.join(unmatched_names, "lost_id"), candidates, "known_id"
    )
    return matches.select("lost_name", "known_name", "candidates", "cid")


def _init_sections(names: DataFrame, length_deltas: list[int]) -> DataFrame:
    """Initialize each name as one section. ``length`` always refers to the known name's section."""
    length = F.length("name") + col("change")
    return names.withColumn("change", explode(lit(length_deltas))).select(
        md5("name").alias("id"),
        length.cast("string").alias("outline"),
        col("name").alias("section"),
        length.cast("long").alias("length"),
    )


def _refine_sections(
    unmatched: DataFrame, known: DataFrame, num_sections: int
) -> tuple[DataFrame, DataFrame]:
    """Split each section into smaller ones and keep those whose outline appears on both sides."""

    def split_sections(df: DataFrame) -> DataFrame:
        length, index = col("length"), col("number")
        start, end = (
            floor(length * boundary / num_sections) for boundary in (index, index + 1)
        )
        prefix = left("section", start)
        suffix = right("section", length - end)
        actual_length = F.length("section") - start - (length - end)
        return (
            df.withColumn("number", explode(lit(list(range(num_sections)))))
            .where(end > start)
            .select(
                "id",
                md5(concat_ws(",", "outline", index, prefix, suffix)).alias("outline"),
                substr("section", start + 1, actual_length).alias("section"),
                (end - start).alias("length"),
            )
        )

    def semi_join_on_outline(df: DataFrame, other: DataFrame) -> DataFrame:
        matched = join_summary(
            df, other.select("outline").distinct(), "outline", "left_semi"
        )
        return checkpoint(matched.distinct())

    known = semi_join_on_outline(split_sections(known), split_sections(unmatched))
    return semi_join_on_outline(split_sections(unmatched), known), known


def _generate_edit_keys(sections: DataFrame, side: str, other_side: str) -> DataFrame:
    """Generate a join key per single edit of a section by hashing its type and surrounding text.

    Sections from the two sides share a key only if they are within one edit of each other, so
    joining on the key produces no unrelated pairs.
    """
    text = col("section")
    length = F.length("section")

    def build_keys_at(position: Column) -> Column:
        def hash_edit(edit_type: str, suffix_start: Column) -> Column:
            return xxhash64(
                lit(edit_type), left(text, position), substr(text, suffix_start)
            )

        insertion_keys = array(hash_edit(f"only in {other_side}", position + 1))
        char_keys = array(
            hash_edit("replaced", position + 2),
            hash_edit(f"only in {side}", position + 2),
        )
        return when(position < length, concat(insertion_keys, char_keys)).otherwise(
            insertion_keys
        )

    edits = explode(flatten(transform(sequence(lit(0), length), build_keys_at)))
    keyed = sections.select("id", "section", "outline", edits)
    return keyed.toDF(f"{side}_id", f"{side}_section", "outline", "edit")
