"""Sinks: day-partitioned time-series tables, topics and archives, retention."""
