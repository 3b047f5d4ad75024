"""Feed loads, reports and cross-feed views, each a Spark job over the input tables."""
