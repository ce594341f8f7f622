import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from pinfold.llm import queries
from pinfold.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    shard_for_key,
    write_shards,
)
from tests.helpers import assert_same_rows
from tests.llm.samples import documents, generate_text, with_clashing_columns


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_pdf) -> None:
    for _, slots in sharded_pdf.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


@pytest.mark.parametrize("shards", [1, 2, 40, 100_000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = np.random.default_rng(0).integers(2**64, size=2000, dtype=np.uint64)
    keys[:2] = 0, 2**64 - 1
    assert list(jump_hash(keys, shards)) == [
        reference_jump_hash(int(key), shards) for key in keys
    ]


def test_adding_shards_moves_proportional_share_of_rows_to_new_shards_only(spark):
    moved_pdf = find_moved_rows(spark.range(50_000), 40, 50, "id").toPandas()
    assert set(moved_pdf["new_shard"]) == set(range(40, 50))
    assert len(moved_pdf) == pytest.approx(10_000, rel=0.03)


def test_shard_assignment_is_independent_of_key_type(spark):
    shard_cols = [
        shard_for_key(col("id").cast(dtype), 9) for dtype in ("int", "long", "string")
    ]
    assert all(
        len(set(row)) == 1 for row in spark.range(99).select(*shard_cols).collect()
    )
    with pytest.raises(ValueError):
        shard_for_key(col("id"), 0)


def test_assigns_slots_to_all_edge_case_rows(spark):
    rows = [(1, "same")] * 3 + [(None, str(n)) for n in range(200)]
    rows += [(2, None), (3, ""), (4, generate_text(0, 300_000))]
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "tags", expr("map(1, 2)")
    )
    sharded_df = assign_shards(
        docs_df.withColumns({"shard": lit("old"), "Slot": lit(-1)}), 3
    )
    assert sorted(sharded_df.columns) == sorted([*docs_df.columns, "shard", "slot"])
    assert_same_rows(sharded_df.drop("shard", "slot", "tags"), docs_df.drop("tags"))
    assignments_pdf = sharded_df.select("doc_id", "shard", "slot").toPandas()
    assert_contiguous_slots(assignments_pdf)
    assert (
        assignments_pdf.groupby("doc_id", dropna=False)["shard"].nunique() == 1
    ).all()
    assert assign_shards(documents(spark, []), 3).isEmpty()


def test_slots_are_independent_of_partitioning_and_written_in_order(spark, tmp_path):
    sharded_df = assign_shards(spark.range(3000, numPartitions=2), 4, "id")
    assert_same_rows(
        assign_shards(spark.range(3000).repartition(7), 4, "id"), sharded_df
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    shard_sizes = dict(sharded_df.groupBy("shard").count().collect())
    for shard, size in shard_sizes.items():
        part_files = sorted(
            Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet")
        )
        slots = [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_document_shards_query_assigns_every_document(spark, corpus_dir, corpus_texts):
    sharded_pdf = queries.document_shards(spark, corpus_dir).toPandas()
    encoded = {doc_id: text.encode() for doc_id, text in corpus_texts.items()}
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded.items()
    ]
    assert_same_rows(
        zip(sharded_pdf["doc_id"], sharded_pdf["size"], sharded_pdf["text_crc32"]),
        expected,
    )
    assert_contiguous_slots(sharded_pdf)
    assert set(sharded_pdf["shard"]) == set(range(40))
    assert set(sharded_pdf.query("grown_shard != shard")["grown_shard"]) == {40}
