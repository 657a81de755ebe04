"""Structured Streaming jobs that incrementally update stored tables.

Corrections arrive weeks late and must still be applied, so no watermark could safely evict state.
The jobs therefore keep their state in keyed tables, and each micro-batch reads and replaces only
the affected games, teams or hours.
"""
