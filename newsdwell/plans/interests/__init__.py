"""Ranks, weights and notification profiles derived from the archive of monthly category scores."""
