"""Cleaning, audits and incremental loads for land register property sales."""

from tallyhouse.plans.register.audits import (
    address_donor_candidates,
    duplicate_sales_audit,
    property_cleaning_summary,
    vacant_flag_counts,
)
from tallyhouse.plans.register.cleaning import (
    address_fill_update,
    address_split,
    clean_property_sales,
)
from tallyhouse.plans.register.loads import property_sales_merge, stored_sales

__all__ = [
    "address_donor_candidates",
    "address_fill_update",
    "address_split",
    "clean_property_sales",
    "duplicate_sales_audit",
    "property_cleaning_summary",
    "property_sales_merge",
    "stored_sales",
    "vacant_flag_counts",
]
