"""Test source targets against iterative redistribution in pure Python, and the mixed output against its plan."""

import math
import random
from collections import Counter

import pytest

from landloom.llm.mixing import MixConfig, mix_sources, plan_mix
from landloom.llm.queries import RECIPE, source_mix
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_sample_rows,
    words_of,
)

pytestmark = pytest.mark.usefixtures("no_python_tasks", "many_partitions")


def expected_mixing_targets(sizes: Counter, volume: float = 1.5) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {
        name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)
    }, {}
    while weights:
        scale = (volume * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            name: 2 * sizes[name]
            for name, weight in weights.items()
            if scale * weight > 2 * sizes[name]
        }
        targets |= capped or {name: scale * weight for name, weight in weights.items()}
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def sum_by_key(pairs) -> Counter:
    sums = Counter()
    for key, value in pairs:
        sums[key] += value
    return sums


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "Z", "a", "Ａ", "😀", None], [10, 1, 2, 2, 3, 2], k=400
    )
    records = [
        (n, random_text(rng, rng.randint(1, 40)), "en", source)
        for n, source in enumerate(sources)
    ]
    records += [(500 + n, text, None, "hot") for n, text in enumerate(EDGE_CASE_TEXTS)]
    records += [
        (None, "no id here", "en", "a"),
        (600, "", "en", "mute"),
        (601, "w\n" * 9000, "en", "long"),
    ]
    return records + records[:3]


def test_each_source_meets_its_target_exactly(spark, rows):
    plan = plan_mix(make_documents(spark, rows), RECIPE).collect()
    sizes = sum_by_key((source, len(words_of(text))) for _, text, _, source in rows)
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (n, len(words_of(text))) for n, text, *_ in rows
    )
    assert {row.source: row.source_size for row in plan} == dict(sizes)
    assert {row.source: row.target for row in plan} == pytest.approx(
        expected_mixing_targets(sizes)
    )
    assert dict(sum_by_key((row.source, row.taken) for row in plan)) == {
        row.source: math.floor(row.target) for row in plan
    }
    assert all(0 <= row.taken <= 2 * row.size for row in plan)
    assert (
        max(
            Counter(
                row.source for row in plan if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


def test_plan_depends_on_seed_but_not_row_order_or_partitioning(spark, rows):
    plan = plan_mix(make_documents(spark, rows), RECIPE).collect()
    assert_same_rows(
        plan_mix(make_documents(spark, rows[::-1]).repartition(7), RECIPE), plan
    )
    reseeded_plan = plan_mix(
        make_documents(spark, rows), MixConfig((5, 2, 1), 1.5, 2, seed=1)
    ).collect()
    assert {(row.doc_id, row.taken) for row in reseeded_plan} != {
        (row.doc_id, row.taken) for row in plan
    }


def test_mixed_output_matches_planned_word_counts(spark, rows):
    docs_df = make_documents(spark, rows)
    texts = {doc_id: text for doc_id, text, *_ in rows}
    mixed_df = mix_sources(docs_df, RECIPE)
    assert mixed_df.dtypes == docs_df.dtypes
    mixed_rows = mixed_df.collect()
    planned_counts = sum_by_key(
        plan_mix(docs_df, RECIPE).select("doc_id", "taken").collect()
    )
    assert (
        sum_by_key((row.doc_id, len(words_of(row.text))) for row in mixed_rows)
        == planned_counts
    )
    assert all(
        texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        for row in mixed_rows
    )
    assert {row.taken for row in mixed_rows} == {"extra"}


def test_named_weights_exclude_unlisted_sources_and_respect_max_epochs(spark):
    docs_df = make_documents(
        spark,
        [(n, "w " * 10, "en", source) for n, source in enumerate(["a", "b", None])],
    )
    plan_df = plan_mix(docs_df, MixConfig({"a": 1, None: 3}, volume=9, max_epochs=3))
    assert dict(plan_df.select("source", "taken").collect()) == {
        "a": 30,
        "b": 0,
        None: 30,
    }


def test_computes_targets_for_thousands_of_skewed_sources(spark):
    rng = random.Random(1)
    sizes = Counter(
        {f"site{n}": min(int(rng.paretovariate(1)), 2000) for n in range(3000)}
    )
    docs_df = make_documents(
        spark,
        [
            (n, "w " * size, "en", source)
            for n, (source, size) in enumerate(sizes.items())
        ],
    )
    assert dict(
        plan_mix(docs_df, RECIPE).select("source", "target").collect()
    ) == pytest.approx(expected_mixing_targets(sizes))


def test_sample_data_meets_source_targets(spark, sample_dir):
    sizes = sum_by_key(
        (row["source"], len(words_of(row["text"])))
        for row in read_sample_rows(sample_dir, "documents")
    )
    sampled_counts = sum_by_key(
        source_mix(spark, sample_dir).select("source", "taken").collect()
    )
    assert dict(sampled_counts) == pytest.approx(expected_mixing_targets(sizes), abs=1)
