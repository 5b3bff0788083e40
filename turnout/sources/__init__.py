"""Warehouse readers and table writers."""

from turnout.sources.warehouse import SchemaError, Source, Warehouse, catalog_source

__all__ = ["SchemaError", "Source", "Warehouse", "catalog_source"]
