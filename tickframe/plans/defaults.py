"""Default parameters of the packaged jobs."""

# Point in time for trailing-window jobs and for loaders that stamp rows
# whose own time is missing: just after the last event time in the tables.
AS_OF = "2026-03-05T00:00:00Z"

# Symbol used by the single-symbol endpoints when none is given.
DEFAULT_SYMBOL = "BTC-USD"
