"""Training sets and models that predict opens, reading time and interest level from device and story embeddings."""
