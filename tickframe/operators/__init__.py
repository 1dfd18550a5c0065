"""DataFrame -> DataFrame operators over trades, derivatives feeds and usage logs."""
