"""Schemas, readers, writers and catalog registration."""

from sectorflow.sources import readers, schemas

__all__ = ["readers", "schemas"]
