"""The control for any pair of tables, on made-up rows."""

from collections import Counter

from pyspark.sql import functions as F

from tieout.plans.tieouts import TieSpec, reconcile_tables


def test_every_key_gets_one_status(spark):
    left = spark.createDataFrame(
        [("a", 1), ("b", 1), ("c", 1), ("c", 2), ("", 1), (None, 1), ("x", 1), ("only", 1)], "id string, v int")
    right = spark.createDataFrame([("A", 1), ("B", 2), ("C", 1), ("x", 1), ("", 1), ("D", 5), ("D", 6)], "key string, v int")
    names = spark.createDataFrame([("a", "A"), ("b", "B"), ("c", "C"), ("only", "O"), ("x", None)], "old string, new string")
    spec = TieSpec(["id"], ["key"], left_map={"id": (names, "old", "new")},
                   rules=[("VALUE_DIFF", lambda: F.col("l_v") != F.col("r_v"))])
    found = Counter((r.id or "", r.status, r.l_v, r.r_v) for r in reconcile_tables(left, right, spec).collect())
    assert found == Counter([
        ("A", "MATCHED", 1, 1), ("B", "VALUE_DIFF", 1, 2), ("C", "DUPLICATE_KEY", None, 1), ("O", "MISSING_RIGHT", 1, None),
        ("D", "MISSING_LEFT", None, None), ("x", "UNMAPPED", 1, None), ("x", "MISSING_LEFT", None, 1),
        ("", "BLANK_LEFT_KEY", 1, None), ("", "BLANK_LEFT_KEY", 1, None), ("", "BLANK_RIGHT_KEY", None, 1)])
