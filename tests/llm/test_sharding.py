import random
from collections import Counter

import pytest

from mallscope.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_documents_df, collect_sorted
from tests.support import assert_same_rows, make_df, values


@pytest.mark.parametrize("partitions", [1, 7])
def test_shard_assignment_matches_global_prefix_sums(spark, spark_options, partitions):
    spark_options(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        }
    )
    rng = random.Random(5)
    texts = [rng.choice([None, "", "é" * rng.randrange(300)]) for _ in range(1500)]
    sizes = [len((text or "").encode()) + 1 for text in texts]
    expected, offset, row_counts, shard_sizes = [], 0, Counter(), Counter()
    for size in sizes:
        shard = int((offset + size / 2) * 16 / sum(sizes))
        expected.append((size, offset, shard, row_counts[shard]))
        offset, row_counts[shard], shard_sizes[shard] = (
            offset + size,
            row_counts[shard] + 1,
            shard_sizes[shard] + size,
        )

    rows = collect_sorted(assign_shards(make_documents_df(spark, texts), 16))
    assert [
        (row.size, row.byte_offset, row.shard, row.slot) for row in rows
    ] == expected
    assert len(shard_sizes) == 16 and all(
        abs(shard_size - offset / 16) < max(sizes)
        for shard_size in shard_sizes.values()
    )


def test_duplicate_rows_get_distinct_slots_and_oversized_row_leaves_shards_empty(spark):
    duplicates_df = assign_shards(
        make_df(spark, DOCUMENTS_SCHEMA, [(1, "abc")] * 5 + [(None, "abc")]), 2
    )
    expected = [(0, 0, 1), (0, 1, 1), (0, 2, 1), (1, 0, 1), (1, 1, 1), (1, 2, None)]
    assert values(duplicates_df, "shard", "slot", "doc_id") == expected
    skewed_df = assign_shards(make_documents_df(spark, ["a", "b" * 10**6, "c"]), 5)
    assert values(skewed_df, "shard", "slot") == [(0, 0), (2, 0), (4, 0)]


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(
        make_documents_df(spark, [str(doc_id) for doc_id in range(40)]), 4
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns),
        sharded_df,
    )
