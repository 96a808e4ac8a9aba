"""Readers for the raw film inputs and sinks for the loaded tables."""
