"""Ingestion of late-arriving pings for days that were already processed.

Both jobs read and rewrite only the days affected by a delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.jobs.load import prepare_pings
from odflow.jobs.publish import DayReport, publish_municipal_networks
from odflow.operators.skew import broadcast_if_small
from odflow.sinks.archive import append_new_pings, append_pings, replace_days
from odflow.sources.archive import filter_available_days, days_of, scan_days
from odflow.sources.tables import DAY_COLUMNS
from odflow.workspace import checkpoint

MERGE_KEYS = ("caid", "utc_timestamp", *DAY_COLUMNS)
# Deduplication keeps the version of a ping that sorts highest by these columns; nulls sort lowest.
PRECEDENCE_COLUMNS = ("delivered_at", "cvegeo", "cve_ent", "cve_mun")


def rerun_late_days(
    late_pings: DataFrame, dataset: str, output: str, **options
) -> list[DayReport]:
    """Append `late_pings` to the archive and republish the affected municipal networks.

    Duplicate pings do not change edge weights, so the job is safe to retry after a failure.
    """
    late_pings = prepare_pings(late_pings)
    append_pings(late_pings.drop("delivered_at"), dataset)
    return publish_municipal_networks(
        late_pings.sparkSession, dataset, days_of(late_pings), output, **options
    )


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest version of each ping. Remaining columns break ties deterministically."""
    tiebreakers = [
        name
        for name in deliveries.columns
        if name not in (*MERGE_KEYS, *PRECEDENCE_COLUMNS)
    ]
    version = F.struct(*PRECEDENCE_COLUMNS, *sorted(tiebreakers))
    latest = deliveries.groupBy(*MERGE_KEYS).agg(F.max(version).alias("version"))
    return latest.select(*MERGE_KEYS, "version.*")


def merge_deliveries(existing: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert the latest delivery of each ping into `existing`, replacing all its earlier rows.

    Rows from earlier deliveries are deduplicated together with the new ones, so the merge is
    idempotent and order-independent. Original rows have a null `delivered_at`.
    """
    if "delivered_at" in existing.columns:
        is_delivery = F.col("delivered_at").isNotNull()
        deliveries = deliveries.unionByName(
            existing.filter(is_delivery), allowMissingColumns=True
        )
        existing = existing.filter(~is_delivery)
    latest = checkpoint(get_latest_versions(deliveries))
    unmatched = existing.join(
        broadcast_if_small(latest.select(*MERGE_KEYS)), list(MERGE_KEYS), "left_anti"
    )
    return unmatched.unionByName(latest, allowMissingColumns=True)


def upsert_late_pings(
    late_pings: DataFrame, dataset: str, quarantine_path: str
) -> list[dt.date]:
    """Merge deliveries and corrections into the archive, and return the days rewritten.

    Rows with a null device ID have an incomplete merge key and are written to `quarantine_path`.
    """
    spark = late_pings.sparkSession
    late_pings = prepare_pings(late_pings)
    append_new_pings(late_pings.filter(F.col("caid").isNull()), quarantine_path)
    valid_pings = late_pings.filter(F.col("caid").isNotNull())
    affected_days = days_of(valid_pings)
    if available_days := filter_available_days(spark, dataset, affected_days):
        # Merge schemas because only previously upserted days have the `delivered_at` column.
        existing = scan_days(spark, dataset, available_days, merge_schema=True).drop(
            "date"
        )
        replace_days(merge_deliveries(existing, valid_pings), dataset)
    elif affected_days:
        replace_days(get_latest_versions(valid_pings), dataset)
    return affected_days
