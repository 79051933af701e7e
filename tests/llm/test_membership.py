"""Picking and dropping documents by id, against plain sets."""

from __future__ import annotations

import pytest

from blotter.llm import membership


@pytest.mark.parametrize("most_bits", [1 << 15, 1 << 27])
def test_ids_are_settled_exactly(spark, monkeypatch, most_bits):
    monkeypatch.setattr(membership, "MOST_BITS", most_bits)  # the small filter lets most rows through
    docs = spark.createDataFrame([(k, str(k)) for k in range(-3000, 30_000)] + [(None, "x"), (7, "again")],
                                 "doc_id long, text string")
    ids = spark.range(0, 40_000, 3).selectExpr("IF(id = 9, NULL, id) AS other")
    wanted = {k for k in range(0, 40_000, 3) if k != 9}
    rows = [tuple(r) for r in docs.collect()]
    inside = sorted(r for r in rows if r[0] in wanted)
    assert sorted(map(tuple, membership.having_ids(docs, ids, "doc_id").collect())) == inside
    left = membership.without_ids(docs, ids, "doc_id")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=repr) == sorted((r for r in rows if r[0] not in wanted), key=repr)
    assert membership.having_ids(docs, ids.limit(0), "doc_id").count() == 0
    assert membership.without_ids(docs, ids.limit(0), "doc_id").count() == len(rows)
