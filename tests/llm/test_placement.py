"""The slot table: balanced, stable when shards change, and right for odd rows."""

from __future__ import annotations

from collections import Counter

import pytest

from panelcast.llm.placement import assign_shards, claim_slots


def test_slots_are_balanced_and_stable():
    shards = [f"s{i}" for i in range(20)]
    table = claim_slots(shards, 10_007)
    sizes = Counter(table)
    assert len(sizes) == 20 and max(sizes.values()) - min(sizes.values()) <= 1
    assert claim_slots(shards[::-1], 10_007) == table
    fewer = claim_slots(shards[:-1], 10_007)
    moved = sum(a != b for a, b in zip(table, fewer) if a != "s19")
    assert moved < 0.15 * len(table)
    with pytest.raises(ValueError):
        claim_slots([], 7)
    with pytest.raises(ValueError):
        claim_slots(["a"], 8)


def test_every_row_gets_the_shard_of_its_key(spark):
    rows = [(i, "t", "old", 1.5) for i in range(3000)] + [(5, None, "old", None), (None, "x", None, None), (None, "y", None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, shard string, slot double")
    placed = assign_shards(frame, ["a", "b", "c"]).collect()
    assert len(placed) == len(rows)
    assert len({(r.doc_id, r.shard) for r in placed}) == 3001
    sizes = Counter(r.shard for r in placed)
    assert set(sizes) == {"a", "b", "c"} and min(sizes.values()) > 850
    assert assign_shards(frame.limit(0)).count() == 0
