"""Readers for the input tables, raw feeds and file layouts, all with explicit schemas."""
