"""Filters for selecting valid events from a behavior log."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Behavior types: page view, add to cart, mark as favorite, purchase. Values must match exactly.
VIEW = "pv"
CART = "cart"
FAVORITE = "fav"
BUY = "buy"
BEHAVIORS = (VIEW, CART, FAVORITE, BUY)


def has(*columns: str) -> Column:
    """Return a predicate that checks that ``ts_s`` and all ``columns`` are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in ("ts_s", *columns)))


def is_action(*behaviors: str) -> Column:
    return F.col("behavior").isin(*behaviors)


def select_actions(events: DataFrame, behavior: str, *columns: str) -> DataFrame:
    """Select ``columns`` and ``ts_s`` for one behavior, dropping rows where any of them is null."""
    return events.filter(is_action(behavior) & has(*columns)).select(*columns, "ts_s")


def item_views(events: DataFrame) -> DataFrame:
    """Return page views with a non-null item ID and timestamp, keeping all columns."""
    return events.filter(is_action(VIEW) & has("item_id"))


def viewed_item() -> Column:
    """Return ``item_id`` for page views with a timestamp, and null for all other rows."""
    return F.when(is_action(VIEW) & has(), F.col("item_id"))
