"""Vector search, sharding and mixing against plain computations on small tables."""

import random
from collections import Counter

import pytest

from gridform.llm.mixing import mix_sources
from gridform.llm.sharding import interleaved_shards
from gridform.llm.vector_search import nearest_by_inner_product


def test_nearest_vectors_match_all_products(spark, monkeypatch):
    monkeypatch.setattr("gridform.llm.vector_search.SHARD_ROWS", 150)
    monkeypatch.setattr("gridform.llm.vector_search.QUERY_ROWS", 20)
    draw = random.Random(2)
    rows = [(i, [float(draw.randint(-3, 3)) for _ in range(4)]) for i in range(600)]
    rows += [(600 + i, [3.0, 3.0, 3.0, 3.0]) for i in range(300)]
    odd = [(1000, None), (1010, [1.0, None, 2.0, 2.0]), (1020, [float("nan")] * 4), (1030, [1.0, 2.0]), (1040, [])]
    table = spark.createDataFrame(rows + odd, "id bigint, vector array<double>")
    found = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in nearest_by_inner_product(table, table["id"] % 10 == 0).collect()}
    expected = {}
    for q, x in rows:
        if q % 10 == 0:
            best = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q)[:5]
            expected |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(best)}
    assert found == expected


@pytest.fixture()
def sources(spark):
    rows = [(i, "w " * (i % 7), "big" if i % 3 else "small" if i % 2 else None) for i in range(501)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string")


def test_shards_hold_the_mixture(sources):
    found = interleaved_shards(sources, 8).join(sources, "doc_id").collect()
    sizes = Counter(r["shard"] for r in found)
    assert len(found) == 501 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in found} == {(s, i) for s, n in sizes.items() for i in range(n)}
    for source in ("big", "small", None):
        held = Counter(r["shard"] for r in found if r["source"] == source)
        assert max(held.values()) - min(held[s] for s in range(8)) <= 2
    assert interleaved_shards(sources.where("false")).collect() == []


def test_shortages_go_to_siblings_before_ancestors(spark):
    """Language a: 100 + 900 words, language b: 1000 words; one word a document."""
    rows = [(i, "w", "a", "x" if i < 100 else "y") for i in range(1000)] + [(1000 + i, "w", "b", "z") for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    weights = {"lang": {"a": 1, "b": 1}, "source": {"x": 1, "y": 1, "z": 1}}
    found = mix_sources(table, {"lang": "lang", "origin": "source"}, budget_share=0.5, weights={"lang": weights["lang"], "origin": weights["source"]})
    assert Counter(r["source"] for r in found.collect()) == {"x": 100, "y": 400, "z": 500}
    twice = mix_sources(table, {"origin": "source"}, budget_share=0.1, epochs=2, weights={"origin": {"x": 1}})
    assert set(Counter(r["doc_id"] for r in twice.collect()).values()) == {2}
    assert mix_sources(table.where("false"), {"origin": "source"}).collect() == []


def test_columns_named_like_those_of_the_plan(sources):
    """Made-up columns with the names of intermediate results pass through the mixing unchanged."""
    clashing = sources.selectExpr("*", "1 AS whole", "2 AS cut", "3 AS rest", "4 AS tokens", "5 AS budget")
    mixed = mix_sources(clashing, {"origin": "source"}, budget_share=0.5)
    plain = mix_sources(sources, {"origin": "source"}, budget_share=0.5)
    assert mixed.columns == [*clashing.columns, "epoch"]
    assert {r["doc_id"] for r in mixed.collect()} == {r["doc_id"] for r in plain.collect()}
