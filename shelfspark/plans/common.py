"""Shared plumbing for query functions: accept a catalog folder or a Catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfspark.catalog import Catalog, load_catalog


def as_catalog(spark: SparkSession, source: str | Catalog) -> Catalog:
    """Every query takes a catalog folder path or a ready Catalog."""
    if isinstance(source, Catalog):
        return source
    return load_catalog(spark, source)
