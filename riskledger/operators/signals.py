"""Cross-tenant signals over the entity state.

A device id, IP or phone number that is active under many tenants at once is
a fraud signal on its own: emulator farms reuse device ids, proxy pools share
IPs and test phone numbers are used everywhere. The state already holds one
row per (tenant, kind, identifier), so the number of tenants an identifier is
active under is a row count per identifier.

The state as delivered by convert_state is partitioned by (dt, kind,
entity_id), so the fold below runs where the rows already are; an identifier has at most one row per tenant, so no identifier
can skew it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.config import DEFAULT, Settings
from riskledger.operators.reports import window_start_ms

SHARED_KINDS = ("smid", "ip", "phone")
SHARED_COLUMNS = (
    "kind", "entity_id", "tenant_count", "flagged_tenant_count", "last_active_ms", "window", "date",
)


def shared_identifiers(state: DataFrame, report_date: int, window: str = "30d",
                       min_tenants: int = 2, kinds: Sequence[str] = SHARED_KINDS,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Identifiers active under at least min_tenants tenants in a report window.

    state: long entity state holding the snapshot the report is for (unique
    on organization, kind, entity_id). A tenant counts when the identifier's
    last activity in that tenant falls in the window (any time for "total").
    Returns one row per identifier with the number of such tenants, how many
    of them have it flagged, and its latest activity among them.
    """
    if min_tenants < 1:
        raise ValueError("min_tenants must be at least 1")
    rows = state.where(F.col("kind").isin(*kinds))
    start = window_start_ms(report_date, window, settings)
    if start is not None:
        rows = rows.where(F.col("last_active_ms") >= start)
    per_id = rows.groupBy("dt", "kind", "entity_id").agg(
        F.count("*").alias("tenant_count"),
        F.count_if(F.col("is_black") == 1).alias("flagged_tenant_count"),
        F.max("last_active_ms").alias("last_active_ms"),
    )
    return per_id.where(F.col("tenant_count") >= min_tenants).select(
        "kind", "entity_id",
        F.col("tenant_count").cast("bigint").alias("tenant_count"),
        F.col("flagged_tenant_count").cast("bigint").alias("flagged_tenant_count"),
        "last_active_ms",
        F.lit(window).alias("window"),
        F.lit(report_date).cast("int").alias("date"),
    )
