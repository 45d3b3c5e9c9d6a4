"""Helpers for turning table operators into ``(spark, data_dir)`` jobs."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.cleaning import CleanTables
from ledgerline.sources.landed import LandedTables


def landed_tables(spark: SparkSession, data_dir: str) -> LandedTables:
    return LandedTables.read(spark, data_dir)


def clean_tables(spark: SparkSession, data_dir: str) -> CleanTables:
    return CleanTables.from_landed(LandedTables.read(spark, data_dir))


def on_clean_tables(fn):
    """Wrap ``fn(CleanTables, **params)`` as ``job(spark, data_dir, **params)``."""
    @functools.wraps(fn)
    def job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        return fn(clean_tables(spark, data_dir), **params)
    job.__name__ = fn.__name__ + "_job"
    job.__qualname__ = job.__name__
    return job


def on_landed_tables(fn):
    """Wrap ``fn(LandedTables, **params)`` as ``job(spark, data_dir, **params)``."""
    @functools.wraps(fn)
    def job(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        return fn(landed_tables(spark, data_dir), **params)
    job.__name__ = fn.__name__ + "_job"
    job.__qualname__ = job.__name__
    return job
