"""Consecutive ids, running sums, slices and insert-ignore on rows spread over many partitions."""

from pyspark.sql import functions as F

from hustings.operators.relational import consecutive_ids, insert_ignore, preceding_sums, slice_rows


def _spread(spark, n=20000):
    # Two differently partitioned inputs, so adaptive execution sees uneven shuffles.
    a = spark.range(0, n, 1, 7).select((F.col("id") * 7919 % n).alias("k"))
    b = spark.range(n, n + 500, 1, 3).select(F.col("id").alias("k"))
    return a.unionByName(b)


def test_consecutive_ids_cover_one_to_n_in_order(spark):
    df = _spread(spark)
    out = consecutive_ids(df, ["k"], "n").collect()
    assert len(out) == 20500
    ordered = sorted(out, key=lambda r: r["k"])
    assert [r["n"] for r in ordered] == list(range(1, 20501))


def test_consecutive_ids_start(spark):
    out = consecutive_ids(spark.range(5).toDF("k"), ["k"], "n", start=10).orderBy("k").collect()
    assert [r["n"] for r in out] == [10, 11, 12, 13, 14]


def test_preceding_sums_match_brute_force(spark):
    rows = [(g, v, w) for g in ("a", "b", "c") for v in range(300) for w in [v % 4 + 1]]
    df = spark.createDataFrame(rows, "g string, v long, w long").repartition(5)
    out = preceding_sums(df, [F.col("g"), F.col("v").desc()], "w", "before", partition_by="g").collect()
    got = {(r["g"], r["v"]): r["before"] for r in out}
    for g, v, _ in rows:
        expected = sum(w for gg, vv, w in rows if gg == g and vv > v)
        assert got[(g, v)] == expected


def test_slice_rows_positions(spark):
    df = _spread(spark, 3000)
    out = slice_rows(df, ["k"], offset=100, limit=50, name="position").orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(101, 151))
    assert [r["k"] for r in out] == list(range(100, 150))


def test_insert_ignore_keeps_stored_rows(spark):
    target = spark.createDataFrame([(1, "stored")], "k int, v string")
    incoming = spark.createDataFrame([(1, "new"), (2, "new"), (2, "new")], "k int, v string")
    out = sorted(tuple(r) for r in insert_ignore(target, incoming, ["k"]).collect())
    assert out == [(1, "stored"), (2, "new")]
    again = insert_ignore(insert_ignore(target, incoming, ["k"]), incoming, ["k"])
    assert again.count() == 2
