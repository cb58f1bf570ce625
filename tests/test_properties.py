"""Properties of the text rules over generated inputs, checked in one Spark pass."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from seoframe.functions import text as X

# made-up titles: words, separators and the odd accented or empty piece
piece = st.text(alphabet="abcé ·'-", min_size=0, max_size=40)
titles = st.lists(piece, min_size=1, max_size=6).map(" - ".join)


@settings(max_examples=30, deadline=None)
@given(st.lists(titles, min_size=1, max_size=25), st.integers(min_value=1, max_value=80))
def test_trim_is_a_fitting_prefix(spark, values, limit):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", X.trim_segments("v", limit).alias("t"),
                     X.product_meta("v", F.lit("es")).alias("m")).collect()
    for r in rows:
        if r["t"] is not None:
            assert len(r["t"]) <= limit
            assert r["v"].startswith(r["t"])
        else:
            assert len(r["v"].split(" - ")[0]) > limit
        assert len(r["m"]) <= 155
