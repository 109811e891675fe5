from pyspark.sql import functions as F

from rangecover.functions.address import address_to_long


def short(x):
    """A bare number n stands for 200.200.200.n in the edge cases."""
    return x if "." in str(x) else f"200.200.200.{x}"


def text_ranges(spark, pairs):
    rows = [(i, short(a), short(b)) for i, (a, b) in enumerate(pairs)]
    return spark.createDataFrame(rows, "range_id long, start_ip string, end_ip string")


def numeric(spark, pairs):
    rows = [(i, lo, hi) for i, (lo, hi) in enumerate(pairs)]
    return spark.createDataFrame(rows, "range_id long, lo long, hi long")


def as_pairs(df, a="lo", b="hi"):
    return sorted((r[a], r[b]) for r in df.collect())


def to_num(spark, text):
    return spark.range(1).select(address_to_long(F.lit(text))).first()[0]
