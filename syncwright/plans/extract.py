"""Moving one tenant's rows with all they link to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import ancestors
from ..sources import store


def tenant_extract(spark: SparkSession, audit: DataFrame, members: DataFrame, tenant: str, output: str) -> DataFrame:
    """Write a tenant's audit rows, and every member they need, as two tables under ``output``.

    Needed are the members who acted in those rows, those who referred them, and so on to
    the end of each chain, so that no link that held breaks in the new store.  Returns
    table_name, row_key and hops: 0 for audit rows, else the fewest links to the member.
    """
    rows = audit.where(F.col("tenant") == tenant)
    actors = rows.where(F.col("actor_id").isNotNull()).select(F.col("actor_id").alias("node")).distinct()
    links = members.select(F.col("member_id").alias("node"), F.col("referred_by").alias("parent"))
    found = ancestors(links, actors)
    store.overwrite(rows, f"{output}/audit_logs")
    store.overwrite(members.join(found, members["member_id"] == found["node"], "left_semi"), f"{output}/members")
    return (rows.select(F.lit("audit_logs").alias("table_name"), F.col("id").alias("row_key"), F.lit(0).alias("hops"))
            .unionByName(found.select(F.lit("members").alias("table_name"), F.col("node").alias("row_key"),
                                      F.col("distance").cast("int").alias("hops"))))
