"""The key rule: lowest valid seq wins, stored keys block, NULL keys and earlier rules never claim."""

from pyspark.sql import functions as F

from wayfare.operators.rules import claim_keys, first_rule


def test_claim_keys(spark):
    rows = [(1, 10, None), (2, 10, "range"), (3, 10, None), (4, None, None), (5, 20, "type"),
            (6, 30, None), (7, 40, None), (8, 40, None)]
    checked = spark.createDataFrame(rows, "seq long, k long, rule string")
    stored = spark.createDataFrame([(30, 0)], "k long, seq long")
    got = {r.seq: (r.rule, r.kept_seq if r.k is not None else None)
           for r in claim_keys(checked, "k", stored).collect()}
    assert got == {1: (None, 1), 2: ("range", 1), 3: ("key", 1), 4: ("key", None), 5: ("type", None),
                   6: ("key", 0), 7: (None, 7), 8: ("key", 7)}


def test_first_rule_keeps_the_earliest(spark):
    df = spark.createDataFrame([(None, True, True), ("type", True, False), (None, None, True), (None, False, None)],
                               "rule string, a boolean, b boolean")
    got = [r.r for r in df.select(first_rule(F.col("rule"), ("reference", F.col("a")),
                                             ("lookup", F.col("b"))).alias("r")).collect()]
    assert got == ["reference", "type", "lookup", None]
