"""Moving cells from old keys: reruns, and keys that may go."""

from __future__ import annotations

from moodline.plans.migration import droppable_keys, legacy_cells, legacy_store_migration
from moodline.sources import read_table


def test_rerun_adds_no_cells_and_all_old_keys_may_go(spark, sf001, scratch):
    first = sorted(map(str, legacy_store_migration(spark, sf001, scratch).collect()))
    assert first == sorted(map(str, legacy_store_migration(spark, sf001, scratch).collect()))
    assert spark.read.parquet(f"{scratch}/cells").count() == len(first)
    old = legacy_cells(read_table(spark, sf001, "store_cells"))
    assert spark.read.parquet(f"{scratch}/dropped_keys").count() == old.select("legacy_key").distinct().count()


def test_a_key_stays_while_one_of_its_cells_is_missing(spark, sf001, scratch):
    moved = legacy_store_migration(spark, sf001, scratch)
    old = legacy_cells(read_table(spark, sf001, "store_cells"))
    lost = old.orderBy("legacy_key", "version_ts", "family", "qualifier").first()
    part = moved.where(~((moved.legacy_key == lost.legacy_key) & (moved.version_ts == lost.version_ts)))
    kept = {r.legacy_key for r in old.select("legacy_key").distinct().collect()} - {r.legacy_key for r in droppable_keys(old, part).collect()}
    assert kept == {lost.legacy_key}
