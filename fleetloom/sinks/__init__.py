"""Sinks: versioned snapshot tables laid out for lookups."""
