"""Scheduled feature job that computes typical reading times per time bucket and builds feature documents."""
