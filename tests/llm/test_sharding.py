"""Tests that shards are contiguous, balanced and gapless."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartcast.llm import queries
from cartcast.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    make_df,
    sort_rows,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def make_sizes_df(spark, rows):
    return make_df(spark, rows, id="BIGINT", bytes="BIGINT")


def assign_shards_sequentially(ordered_rows, num_shards):
    sizes = [max(size or 1, 1) for _, size in ordered_rows]
    offset, row_counts, assignments = 0, Counter(), []
    for row, size in zip(ordered_rows, sizes, strict=True):
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        assignments.append((*row, shard, row_counts[shard]))
        offset, row_counts[shard] = offset + size, row_counts[shard] + 1
    return sort_rows(assignments)


def test_shards_match_sequential_assignment(session):
    rng = random.Random(0)
    rows = [(row_id, int(rng.paretovariate(1.2) * 10**15)) for row_id in range(300)]
    result_df = assign_shards(
        make_sizes_df(session, rows[::-1]), F.col("bytes"), ["id"], 7
    )
    assert collect_sorted_tuples(result_df) == assign_shards_sequentially(rows, 7)


def test_handles_nulls_and_duplicate_rows(session):
    rows = [(None, 5), (0, None), (1, 0), *[(2, 3)] * 100, (3, 40)]
    result_df = assign_shards(make_sizes_df(session, rows), F.col("bytes"), ["id"], 4)
    assert collect_sorted_tuples(result_df) == assign_shards_sequentially(rows, 4)


def test_handles_single_row_empty_input_and_conflicting_columns(session):
    sizes_df = with_conflicting_columns(
        make_sizes_df(session, [(1, 10)]), "shard", "row", "size", "part"
    )
    result_df = assign_shards(sizes_df, F.col("bytes"), ["id"], 16)
    assert collect_sorted_tuples(result_df) == [(1, 10, 8, "row", "size", "part", 0)]
    assert (
        collect_sorted_tuples(
            assign_shards(
                make_sizes_df(session, []), F.col("bytes"), ["id"], 3, F.col("id")
            )
        )
        == []
    )


def test_colocates_small_groups_and_splits_skewed_group(session):
    rows = [(group, 10) for group in range(1, 30) for _ in range(3)] + [(0, 30)] * 40
    result_df = assign_shards(
        make_sizes_df(session, rows), F.col("bytes"), ["id"], 11, group=F.col("id")
    )
    shards_by_group = defaultdict(set)
    shard_sizes = Counter()
    for row in result_df.collect():
        shards_by_group[row.id].add(row.shard)
        shard_sizes[row.shard] += row.bytes
    assert {
        group for group, shard_ids in shards_by_group.items() if len(shard_ids) > 1
    } == {0}
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 11) <= 30 for shard in range(11)
    )


@pytest.mark.parametrize(("shards", "tasks", "file_count"), [(4, 1, 4), (1, 5, 5)])
def test_write_shards_preserves_row_order(session, tmp_path, shards, tasks, file_count):
    sizes_df = make_sizes_df(session, [(row_id, 1) for row_id in reversed(range(40))])
    sharded_df = assign_shards(sizes_df, F.col("bytes"), ["id"], shards)
    write_shards(sharded_df, str(tmp_path / "shards"), tasks)
    files = sorted(tmp_path.glob("shards/*/*.parquet"))
    assert len(files) == file_count
    assert [i for file in files for i in pq.read_table(file)["id"].to_pylist()] == list(
        range(40)
    )


def test_query_assigns_every_document_to_a_shard(spark, corpus):
    texts = {doc["doc_id"]: doc["text"].encode() for doc in table(corpus, "documents")}
    rows = queries.document_shards(spark, str(corpus)).collect()
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    mean_shard_size = sum(row.size for row in rows) / 16
    max_doc_size = max(row.size for row in rows)
    for shard in range(16):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(sum(row.size for row in shard_rows) - mean_shard_size) <= max_doc_size
        )
