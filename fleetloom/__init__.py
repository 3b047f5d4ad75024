"""fleetloom: Spark jobs that turn spreadsheet exports of a vehicle fleet into keyed,
signed, incrementally merged document tables.

Column functions live in ``fleetloom.functions``, table operators in
``fleetloom.operators``, file listing and workbook decoding in ``fleetloom.sources``,
the snapshot store in ``fleetloom.sinks``, the feed loads and reports in
``fleetloom.plans`` and the micro-batch variants in ``fleetloom.streaming``.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
