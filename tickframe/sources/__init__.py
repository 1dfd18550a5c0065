"""Readers and normalisers for landed feed messages and exchange payloads."""
