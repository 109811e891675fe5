"""Loading range text files into a stored range table, once per line."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rangecover.functions.address import long_to_address
from rangecover.operators.ranges import with_range_error
from rangecover.operators.scan import pin_frame
from rangecover.sources.text import read_range_text
from rangecover.sources.workspace import is_written


def ingest_lines(spark: SparkSession, folder: str, table: str, quarantine: str) -> None:
    """Append the valid lines of ``folder`` to ``table`` in canonical form.

    Rows are keyed by (file_path, line_no): lines already stored are skipped
    (a left anti join on the key), so loading the same files again adds
    nothing. Invalid lines go to ``quarantine`` with their error, again once.
    """
    # Valid and invalid lines are two writes; the files are read and numbered once for both.
    lines = pin_frame(with_range_error(read_range_text(spark, folder, numbered=True), "start", "end"))
    extra = [c for c in lines.columns if c not in ("file_path", "line_no", "value", "start", "end", "lo", "hi", "error")]
    key = ["file_path", "line_no", *extra]
    good = lines.filter(F.col("error").isNull()).select(
        *key, long_to_address("lo").alias("start_ip"), long_to_address("hi").alias("end_ip")
    )
    bad = lines.filter(F.col("error").isNotNull()).select(*key, "value", "error")
    for rows, location in ((good, table), (bad, quarantine)):
        stored = is_written(spark, location)
        if stored:
            present = spark.read.parquet(location).select("file_path", "line_no")
            rows = rows.join(present, ["file_path", "line_no"], "left_anti")
        rows.write.mode("append" if stored else "overwrite").parquet(location)
