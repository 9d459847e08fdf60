"""Freight cost analytics on Spark: from spreadsheet ingestion to reconciled data marts."""
