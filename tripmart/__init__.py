"""Spark jobs that turn raw taxi-trip files into audited daily zone metrics.

Data moves through three layers: Bronze holds raw source records, Silver one row per valid trip, and Gold
one row per pickup date and zone.
"""
