"""Reconcile each usage record against the billing in effect for its card at the time of use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from roamledger.functions.numbers import record_usage_gb
from roamledger.operators.cards import MATCHED, reconcile_billing
from roamledger.sources.catalog import Target, overwrite_warehouse_table
from roamledger.sources.schemas import USAGE_MONTH
from roamledger.sources.scratch import materialize
from roamledger.sources.tables import SourceTables

EXCEPTION_TABLE = "billing_exceptions"


def reconcile_usage(tables: SourceTables, warehouse: Target) -> DataFrame:
    """Aggregate record counts, distinct cards and usage by month, product and finding.

    Overwrites the `billing_exceptions` table in `warehouse` (a directory or namespace) with the
    unmatched records, each with its finding and the products that were billed.
    """
    source_dfs = (
        tables[name]
        for name in ("usage_records", "card_billing", "card_cycles", "cycle_history")
    )
    findings = materialize(reconcile_billing(*source_dfs), "billing_findings")
    overwrite_warehouse_table(
        warehouse, EXCEPTION_TABLE, findings.filter(col("finding") != MATCHED)
    )
    return findings.groupBy(*USAGE_MONTH, "product_id", "finding").agg(
        count("*").alias("records"),
        count_distinct("imsi").alias("cards"),
        F.sum(record_usage_gb()).alias("usage_gb"),
    )
