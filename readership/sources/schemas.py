"""Declared schemas of the source tables.

Every column is nullable: the feeds are loaded as they arrive and the reports decide
how NULLs count. Types are Spark's; the DDL strings read like the table descriptions.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

INTERACTIONS = "array<struct<module:struct<element:struct<name:string>>>>"

DECLARED_DDL: dict[str, str] = {
    "pageviews": (
        "date date, pageview_id string, user_id string, session_index bigint, "
        "agent_day_session_pageview_index bigint, session_channel_1 string, "
        "session_channel_2 string, session_channel_3 string"
    ),
    "page_events": (
        "_pt timestamp, pageview_id string, agent_id string, source_app string, "
        f"url struct<raw:string>, interactions {INTERACTIONS}"
    ),
    "pageview_user_types": "date date, pageview_id string, user_id string, user_type_2 string",
    "entitlements": (
        "ingest_date date, dt date, pageview_id string, financial_entitlements_category string, "
        "financial_entitlement_group string"
    ),
    "reader_activity": "date date, user_id string, reader_type string",
    "page_catalog": "ga_id string, page_type string",
    "click_facts": (
        "date date, page_id string, session_channel_1 string, content_type_1 string, "
        "num_pclicks bigint, num_pv bigint"
    ),
    "page_revenue": "date date, page_id string, affiliate_earnings decimal(18,2), product_clicks bigint",
    "subscriber_snapshots": (
        "snapshot_date date, financial_entitlement string, subscriber_type string, region string, "
        "subscriber_accounts bigint"
    ),
    "fiscal_calendar": "fiscal_week_end_date date, fiscal_year bigint, fiscal_month bigint, fiscal_week bigint",
    "kpi_forecast": (
        "year bigint, month bigint, metric_type string, search_review_ctr double, wau double, "
        "logged_in_users double, aff_revenue double, epc double, net_adds double, readers double, "
        "pv double, sessions double, sessions_per_reader double, pages_per_session double, "
        "pclicks double, total_ctr double"
    ),
}

SOURCES = tuple(DECLARED_DDL)

KPI_COLUMNS = (
    "search_review_ctr", "wau", "logged_in_users", "aff_revenue", "epc", "net_adds", "readers",
    "pv", "sessions", "sessions_per_reader", "pages_per_session", "pclicks", "total_ctr",
)


def declared_schema(name: str) -> StructType:
    """The declared ``StructType`` of source ``name``."""
    return StructType.fromDDL(DECLARED_DDL[name])
