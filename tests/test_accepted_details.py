"""Details that pass are written from where they are read; only copies are brought together."""

from wayfare.plans.load import accepted_details
from wayfare.schema import DETAIL_SPECS


def test_only_copies_of_details_are_shuffled(spark):
    """Made-up messages: 2 came twice, 3 has no such day, 4 is refused, 5 came twice and is refused."""
    rows = [(7, "2024-01-01", "a", 1), (7, "2024-01-02", "b", 2), (7, "2024-01-02", "b", 2), (7, "2024-02-30", "c", 3),
            (9, "2024-01-03", "d", 4), (9, "2024-01-04", "e", 5), (9, "2024-01-04", "e", 5)]
    rows = spark.createDataFrame(rows, DETAIL_SPECS["A"].raw_schema)
    refused, repeated = (spark.createDataFrame([(s,) for s in seqs], "seq long").hint("broadcast") for seqs in ((4, 5), (2,)))
    kept = accepted_details(rows, DETAIL_SPECS["A"], refused, repeated)
    assert sorted((r.seq, r.address) for r in kept.collect()) == [(1, "a"), (2, "b")]
    assert kept._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
