"""Tables by folder are written as their rows lie, where a join has just shuffled them."""

from wayfare.sources.store import TableStore


def test_rows_that_lie_together_are_not_shuffled_again(spark, scratch):
    rows = spark.range(40).selectExpr("id", "cast(id % 2 as int) as half").repartition(4, "id")
    store = TableStore(spark, f"{scratch}/gathered")
    for gather in (True, False):
        back = store.write(f"t{gather}", rows, partition_by=("half",), gather=gather)
        assert sorted(map(tuple, back.select("id", "half").collect())) == [(i, i % 2) for i in range(40)]
    assert len(store.read("tFalse").inputFiles()) > len(store.read("tTrue").inputFiles())
