"""Reusable DataFrame operators; they know nothing about orders or products."""

from strata.operators.asof import asof_latest
from strata.operators.joins import lookup_enrich, orphan_rows
from strata.operators.ordering import Order, asc, desc, first_row_per_key, newest_row_per_key
from strata.operators.profile import contract_rules, rule_counts, surplus_rows, table_profile

__all__ = [
    "Order",
    "asc",
    "asof_latest",
    "contract_rules",
    "desc",
    "first_row_per_key",
    "lookup_enrich",
    "newest_row_per_key",
    "orphan_rows",
    "rule_counts",
    "surplus_rows",
    "table_profile",
]
