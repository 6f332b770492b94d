"""Incremental refresh of the stored layers as snapshots land."""
