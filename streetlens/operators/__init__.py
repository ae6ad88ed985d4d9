"""Reusable DataFrame operators: geocoding, spatial joins, windows,
deduplication, street and feed row handling, clustering and sketches."""
