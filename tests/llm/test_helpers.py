"""Test prefix scans, grouped mapping, word hashing and connected components against pure Python references."""

import itertools
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landloom.llm import tables
from landloom.llm.components import connected_components
from landloom.llm.expressions import cumulative_sums
from landloom.llm.probability import (
    chi_squared_quantile,
    chi_squared_cdf,
    binomial_quantile,
)
from landloom.llm.scans import assign_range_blocks, with_previous_row, with_prefix_sums
from landloom.llm.tasks import map_groups
from landloom.llm.words import Words, build_translation_table
from tests.llm.corpus import make_df, smallest_connected, words_of


@pytest.mark.usefixtures("many_partitions")
def test_prefix_sums_and_previous_row_cross_block_boundaries(spark):
    blocks_df = assign_range_blocks(spark.range(200), ["id"])
    prefix_sums_df = with_prefix_sums(blocks_df, ["id"], total=F.col("id"))
    rows = sorted(
        with_previous_row(prefix_sums_df, ["id"])
        .select("id", "total", "predecessor.id", "block")
        .collect()
    )
    assert len({row.block for row in rows}) == 4
    assert [row[:3] for row in rows] == [
        (n, n * (n + 1) // 2, n - 1 if n else None) for n in range(200)
    ]


def test_cumulative_sums_of_arrays(spark):
    arrays = [list(range(1, n + 1)) for n in (0, 1, 2, 3, 4, 5, 8, 9, 100)]
    actual = (
        make_df(spark, "numbers array<int>", zip(arrays))
        .select(cumulative_sums(F.col("numbers")))
        .collect()
    )
    assert [row[0] for row in actual] == [
        list(itertools.accumulate(numbers)) for numbers in arrays
    ]


def test_map_groups_does_not_split_groups_across_arrow_batches(spark):
    group_sizes = [1, 7, 7, 30, 2, 5, 1, 14]
    df = make_df(
        spark,
        "key long",
        [(key,) for key, size in enumerate(group_sizes) for _ in range(size)],
    )

    def count_rows(batch, groups):
        return (
            {
                "key": [batch["key"][group.start].as_py()],
                "n": [group.stop - group.start],
            }
            for group in groups
        )

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert sorted(
            map_groups(df, "key", count_rows, "key long, n long").collect()
        ) == list(enumerate(group_sizes))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@settings(deadline=None)
@given(st.lists(st.text("aaab\0é😀 \n", max_size=40), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.split([text.encode() for text in texts], build_translation_table())
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes().tolist())))
        == len(set(expected))
        == len(np.unique(words.hashes()))
    )


@pytest.mark.usefixtures("many_partitions")
def test_connected_components_on_long_path_star_and_random_graphs(spark, monkeypatch):
    for agg_name in ("collect_list", "collect_set"):
        monkeypatch.setattr(
            F,
            agg_name,
            lambda _: pytest.fail("the links of a hub would become one row"),
        )
    rng = random.Random(1)
    edges = [
        *itertools.pairwise(rng.sample(range(-300, 300), 600)),
        *((1999, n) for n in range(1000, 1500)),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ] + [(5000, 5000)]
    expected = smallest_connected(itertools.chain(*edges), edges)
    actual = connected_components(
        make_df(spark, "node long, root long", edges), tables.stored
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_scratch_tables_are_cleaned_up_and_stored_tables_persist(spark):
    with tables.scratch_tables(spark) as store:
        scratch_df = store(spark.range(3))
        scratch_files = scratch_df.inputFiles()
        stored_df = tables.stored(scratch_df)
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in scratch_files)
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in scratch_files
    )
    assert stored_df.count() == 3


def test_broadcast_hint_is_applied_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 5)
    small_df = spark.range(5)
    large_df = spark.range(6)
    assert tables.broadcast_if_small(small_df) is not small_df
    assert tables.broadcast_if_small(large_df) is large_df


def test_distribution_functions_match_reference_values():
    assert chi_squared_quantile(0.95, 6) == pytest.approx(12.592, rel=0.005)
    assert chi_squared_cdf(15.507, 8) == pytest.approx(0.95, abs=0.001)
    # For X ~ Binomial(10, 0.5), P(X < 2) = 11/1024.
    assert [
        binomial_quantile(10, 0.5, tail_prob) for tail_prob in (0.0107, 0.0108)
    ] == [1, 2]
