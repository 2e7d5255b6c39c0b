"""Retail analytics and data quality on Spark."""

from tillbook.session import build_session
from tillbook.sources.shop import Shop, open_shop
from tillbook.sources.store import Store

__all__ = ["Shop", "Store", "build_session", "open_shop"]
