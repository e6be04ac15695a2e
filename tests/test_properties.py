"""Property tests against plain-Python references on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaystone.functions import truncate_utf8_bytes
from quaystone.operators.latest import latest_per_key

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 5)),
              st.one_of(st.none(), st.text(alphabet="ab", max_size=2))),
    max_size=30)


@SETTINGS
@given(rows=rows_strategy, partitions=st.integers(1, 5))
def test_latest_per_key_matches_python(spark, rows, partitions):
    df = spark.createDataFrame(rows, "k int, ts int, v string").repartition(partitions)
    got = {r["k"]: (r["ts"], r["v"]) for r in latest_per_key(df, ["k"], ["ts"], ["ts", "v"]).collect()}

    def order(row):
        # Nulls sort before any value, as in Spark's ascending order.
        return tuple((x is not None, x if x is not None else 0) for x in row[1:])

    want = {}
    for k in {r[0] for r in rows}:
        best = max((r for r in rows if r[0] == k), key=order)
        want[k] = (best[1], best[2])
    assert got == want


@SETTINGS
@given(texts=st.lists(st.text(max_size=40), max_size=10), width=st.integers(4, 30))
def test_utf8_cut_matches_python(spark, texts, width):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(truncate_utf8_bytes(F.col("s"), width)).collect()]

    def cut(t):
        while len(t.encode("utf-8")) > width:
            t = t[:-1]
        return t

    assert got == [cut(t) for t in texts]
