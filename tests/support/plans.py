"""Helpers for inspecting Spark physical plans."""

import io
from contextlib import redirect_stdout

from playledger.runtime import temporary_settings


def explain_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def get_final_plan(df):
    """Execute the query and return the final plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return explain_plan(df).split("== Initial Plan ==")[0]


def count_scanned_rows(df):
    """Execute the query and return the total number of rows output by its Parquet scans."""
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
