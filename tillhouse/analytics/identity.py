"""Identity resolution for customers with multiple ids."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillhouse.functions.parsing import as_text, fold_ascii
from tillhouse.operators.components import cluster_by_shared_value
from tillhouse.operators.joins import union_all


def cluster_customers_by_email(sources: Iterable[DataFrame]) -> DataFrame:
    """Cluster customer ids linked, directly or transitively, by any current or past email.

    Matching ignores surrounding spaces and ASCII case. Values without an @ are treated as null.
    """
    customers = union_all(source.select("customer_id", "email") for source in sources)
    email = col("email")
    customer_emails = customers.select(
        as_text(col("customer_id")).alias("customer_id"),
        when(email.contains("@"), fold_ascii(email)).alias("email"),
    )
    return cluster_by_shared_value(customer_emails, "customer_id", "email")
