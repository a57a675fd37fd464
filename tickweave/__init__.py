"""Spark jobs for market data: landed ticks, bars, corporate actions, sectors
and crypto derivatives turned into clean, enriched, partitioned tables."""

__version__ = "0.1.0"
