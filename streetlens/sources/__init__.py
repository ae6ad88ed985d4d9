"""Readers: landed tables, archive lines, query-feed payloads, availability
documents and the stored incident table."""
