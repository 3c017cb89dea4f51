"""Readers for the input tables and the raw archive and feed formats."""
