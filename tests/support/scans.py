"""Counting what a plan reads."""

from pyspark.sql import DataFrame


def count_scanned_rows(frame: DataFrame) -> int:
    """Run a frame of a session without adaptive execution; gives the rows that its scans read."""
    frame = frame.select("*")
    frame.collect()
    scans = frame._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )
