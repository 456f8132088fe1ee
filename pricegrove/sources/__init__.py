"""Readers and writers for input tables, CSV deliveries, saved models and job outputs."""
