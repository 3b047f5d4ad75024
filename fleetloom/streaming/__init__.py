"""Structured Streaming variants of the loads: state in checkpoints, stores as snapshots."""
