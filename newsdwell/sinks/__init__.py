"""Writers for job outputs, keyed stores and intermediate results."""
