from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlens.plans.activity import function_statistics
from fleetlens.sources.parts import PartStore


def rows(df):
    return Counter(map(tuple, df.collect()))


def part_of(invocations, i, n=4):
    return invocations.where(F.abs(F.hash("day", "hashfunction")) % n == i)


def test_unfinished_compaction_leaves_the_old_contents(spark, scratch, monkeypatch):
    store = PartStore(spark, scratch, ("id",))
    for i in range(3):
        store.add(spark.range(i * 10, i * 10 + 10), str(i))

    def stop(*_):
        raise OSError("stopped")

    monkeypatch.setattr(store, "_replace_contents", stop)
    with pytest.raises(OSError):
        store.compact()
    assert sorted(r.id for r in PartStore(spark, scratch, ("id",)).read().collect()) == list(range(30))


def test_filled_parts_are_not_written_again(spark, scratch):
    store = PartStore(spark, scratch, ("id",))
    noise = spark.range(400_000, numPartitions=1).select("id", F.rand(1).alias("x"))
    store.add(noise, "large")
    large = store._contents()["parts"][0]
    for i in range(3):
        store.add(noise.limit(10), str(i))
    store.compact(file_mb=1)
    assert large in store._contents()["parts"]
    assert len(store._contents()["parts"]) == 2
    assert store.read().count() == 400_030


def test_results_read_before_stay_readable_until_removed(spark, scratch):
    store = PartStore(spark, scratch, ("id",))
    for i in range(2):
        store.add(spark.range(5), str(i))
    before = store.read()
    store.compact()
    assert before.count() == 10
    store.remove_replaced()
    assert store.read().count() == 10


def test_empty_store(spark, scratch):
    with pytest.raises(RuntimeError):
        PartStore(spark, scratch, ("id",)).read()
