"""Reusable, domain-agnostic DataFrame operators."""
