"""Tests for source mixing with capped water-filling."""

import random

import pytest

from kilocast.llm import mixing
from tests.helpers import make_df, physical_plan, collect_sorted_tuples
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Sources sort by code point as B, a, c, é, null, giving weights 5, 2, 1, 5, 2 for a budget of 1,000 words.
    # B and é hit their caps immediately. Their excess takes a to its cap, and the last 640 words are split 1:2.
    sizes = {"a": 110, None: 500, "B": 10, "é": 0, "c": 380}
    rows = [
        (n, "w\t" * size or None, source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    plan_df = mixing.plan_mix(
        with_conflicting_columns(
            make_df(spark, rows, SCHEMA), "size", "target", "_plan"
        ),
        (5, 2, 1),
    )
    expected = [
        (110, 330, 3),
        (500, 1280 / 3, 1),
        (10, 30, 3),
        (0, 0, 0),
        (380, 640 / 3, 1),
    ]
    actual = collect_sorted_tuples(plan_df, "doc_id", "source_size", "target", "copies")
    assert [row[1:] for row in actual] == [pytest.approx(row) for row in expected]
    mixed_df = mixing.explode_epochs(plan_df)
    assert collect_sorted_tuples(mixed_df.where("doc_id < 2"), "doc_id", "epoch") == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
    ]
    assert collect_sorted_tuples(mixed_df.select("_plan").distinct()) == [("_plan",)]
    assert not any(
        keyword in physical_plan(mixed_df)
        for keyword in ("Python", "Arrow", "partitioning")
    )


def test_source_totals_are_within_half_a_document_of_target_for_any_partitioning(
    spark, monkeypatch
):
    rng = random.Random(1)
    rows = [
        (n, "word " * rng.randint(0, 40), "hot" if n % 3 == 0 else f"s{n % 7}")
        for n in range(3000)
    ]
    docs = make_df(
        spark,
        [*rows, (None, "a b", "s1"), (None, "c", "s1"), (7, "x", "s2"), (7, "x", "s2")],
        SCHEMA,
    )
    plan_df = mixing.plan_mix(docs, (5, 2, 1))
    plan_pdf = plan_df.toPandas().assign(taken=lambda pdf: pdf["size"] * pdf["copies"])
    for _, source_pdf in plan_pdf.groupby("source"):
        assert abs(source_pdf["taken"].sum() - source_pdf["target"].iloc[0]) <= 20
        assert source_pdf["copies"].max() <= min(3, source_pdf["copies"].min() + 1)
    assert plan_pdf.groupby("source")["target"].first().sum() == pytest.approx(
        plan_pdf["size"].sum()
    )

    monkeypatch.setattr(mixing, "DOCUMENTS_PER_RANGE", 4)
    assert collect_sorted_tuples(
        mixing.plan_mix(docs.repartition(5), (5, 2, 1))
    ) == collect_sorted_tuples(plan_df)
    assert collect_sorted_tuples(
        mixing.plan_mix(docs, (5, 2, 1), seed=1)
    ) != collect_sorted_tuples(plan_df)


def test_named_weights_with_infeasible_budget(spark):
    docs = make_df(
        spark,
        [(1, "w " * 200_000, "x"), (2, "a b", None), (3, "a b", "unnamed")],
        SCHEMA,
    )
    plan_df = mixing.plan_mix(docs, {"x": 1, None: 2}, max_epochs=2, budget=10)
    assert collect_sorted_tuples(plan_df, "doc_id", "target", "copies") == [
        (1, 400_000, 2),
        (2, 4, 2),
        (3, 0, 0),
    ]
    with pytest.raises(ValueError):
        mixing.plan_mix(docs, [1, -1])
