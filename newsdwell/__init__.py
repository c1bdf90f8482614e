"""Spark jobs for analysing reading behaviour in a short-news app."""

from newsdwell.run import Run
from newsdwell.sources.tables import Tables

__all__ = ["Run", "Tables"]
