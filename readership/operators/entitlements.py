"""Subscriber user types from entitlement rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRODUCT = "Gearlab"

# entitlement category -> user type; the product's own name maps to PRODUCT_ONLY
PRODUCT_ONLY = "Product Only"
CATEGORY_TYPES = {
    "Multi Products - Single Entitlement": "Multi w/ Product",
    "Multi Products - Multi Entitlement": "ADA",
    "HD": "HD",
}

CATEGORY = "financial_entitlements_category"
GROUP = "financial_entitlement_group"


def has_product(product: str = PRODUCT, group: str = GROUP) -> Column:
    """True when the entitlement group contains the product name (case-sensitive)."""
    return F.coalesce(F.col(group).contains(F.lit(product)), F.lit(False))


def user_type(product: str = PRODUCT, category: str = CATEGORY) -> Column:
    """User type of a category; NULL for a category outside the rules."""
    c = F.col(category)
    out = F.when(c == F.lit(product), F.lit(PRODUCT_ONLY))
    for cat, label in CATEGORY_TYPES.items():
        out = out.when(c == F.lit(cat), F.lit(label))
    return out


def classify_entitlements(entitlements: DataFrame, product: str = PRODUCT) -> DataFrame:
    """Distinct (user_type, pageview_id, dt) of entitlements whose group holds the product."""
    return (entitlements.where(has_product(product))
                        .select(user_type(product).alias("user_type"), "pageview_id", "dt")
                        .distinct())


def reject_reason(product: str = PRODUCT) -> Column:
    """Why a row yields no user type, or NULL when it does."""
    known = F.col(CATEGORY).isin(product, *CATEGORY_TYPES)
    return (F.when(~has_product(product), F.lit("group without product"))
             .when(F.col(CATEGORY).isNull() | ~known, F.lit("unknown category")))
