"""Test histogram-based top-k selection against a full sort."""

import pytest

from wakeline.llm.selection import draw, take_top_by_quota


def create_level_df(spark, num_rows, level_expr, key_expr="id"):
    df = spark.range(num_rows, numPartitions=40)
    return df.selectExpr(
        "id",
        "id % 2 AS choice",
        f"{level_expr} AS level",
        f"{draw(0, key_expr)} AS draw",
    )


@pytest.mark.parametrize(
    "level", ["0", "id % 97 - 50", "IF(id % 3 = 0, 500, id % 501)"]
)
@pytest.mark.parametrize("quotas", [{0: 300, 1: 1}, {0: 0, 1: 20_000, 2: 5}])
def test_selection_matches_full_sort(spark, level, quotas):
    df = create_level_df(spark, 20_000, level)
    ranked = sorted(df.collect(), key=lambda row: (-row.level, row.draw))
    expected = [
        [row.id for row in ranked if row.choice == choice][:quota]
        for choice, quota in quotas.items()
    ]
    assert take_top_by_quota(df, quotas)["id"].to_pylist() == sum(expected, [])


@pytest.mark.parametrize("key", ["id", "IF(id % 3 = 0, NULL, id)"])
def test_skewed_level_is_not_fully_collected_to_driver(spark, monkeypatch, key):
    df = create_level_df(spark, 200_000, "IF(id < 30, 1, 0)", key)
    collected_counts = []
    original_to_arrow = type(df).toArrow

    def to_arrow_spy(self):
        collected_counts.append(self.count())
        return original_to_arrow(self)

    monkeypatch.setattr(type(df), "toArrow", to_arrow_spy)
    assert take_top_by_quota(df, {0: 100}).num_rows == 100
    assert sum(collected_counts) < 300


def test_empty_input_returns_no_rows(spark):
    assert take_top_by_quota(create_level_df(spark, 0, "0"), {0: 5}).num_rows == 0
