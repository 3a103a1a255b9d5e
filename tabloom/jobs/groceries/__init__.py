"""Market basket analysis of grocery receipts: item support and association rules."""

from tabloom.jobs.groceries.baskets import (
    grocery_basket_items,
    grocery_basket_sample,
    grocery_basket_summary,
    grocery_daily_support_stream,
    grocery_item_frequency,
)
from tabloom.jobs.groceries.rules import grocery_association_rules, grocery_store_rules

__all__ = [
    "grocery_association_rules",
    "grocery_basket_items",
    "grocery_basket_sample",
    "grocery_basket_summary",
    "grocery_daily_support_stream",
    "grocery_item_frequency",
    "grocery_store_rules",
]
