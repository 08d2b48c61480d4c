"""Reading the shop's tables with their declared schemas, and cleaning them."""

from shoplytics.sources.tables import TABLES, ShopTables, load_tables, read_table

__all__ = ["TABLES", "ShopTables", "load_tables", "read_table"]
