from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators.layout import align_by_version, in_version_order


def skewed(spark):
    # Made-up change rows: version 7 holds most of them, as a bulk transaction would.
    rows = [(7, "U", k, f"x{k}") for k in range(3000)]
    rows += [(v, "I", 10_000 + v, f"y{v}") for v in range(1, 400)]
    return spark.createDataFrame(rows, "SYS_CHANGE_VERSION BIGINT, SYS_CHANGE_OPERATION STRING, k INT, v STRING")


def test_numbering_is_global_and_ordered_with_a_huge_version(spark):
    df = skewed(spark)
    out = in_version_order(df, ["k"], partitions=8)
    got = [(r["seq"], r["SYS_CHANGE_VERSION"], r["k"]) for r in out.collect()]
    want = [(i + 1, v, k) for i, (v, k) in enumerate(sorted((r["SYS_CHANGE_VERSION"], r["k"]) for r in df.collect()))]
    assert got == want


def test_aligned_parts_never_split_a_version(spark):
    out = align_by_version(skewed(spark), ["k"], 6)
    parts = out.groupBy("SYS_CHANGE_VERSION").agg(F.countDistinct("part").alias("n")).where("n > 1").count()
    assert parts == 0
    ranges = sorted((r["lo"], r["hi"]) for r in out.groupBy("part").agg(F.min("SYS_CHANGE_VERSION").alias("lo"), F.max("SYS_CHANGE_VERSION").alias("hi")).collect())
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert out.count() == skewed(spark).count()


def test_aligned_files_are_in_version_order(spark):
    out = align_by_version(skewed(spark), ["k"], 6)
    files = [r["p"] for r in out.select(F.col("_metadata.file_path").alias("p")).distinct().collect()]
    assert files
    for path in files:
        rows = [(r["SYS_CHANGE_VERSION"], r["k"]) for r in spark.read.parquet(path).collect()]
        assert rows == sorted(rows), path
