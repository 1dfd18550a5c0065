"""Column-level building blocks: ordering keys, time helpers, parsers and indicators."""
