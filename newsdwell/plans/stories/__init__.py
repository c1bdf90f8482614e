"""Story eligibility, embeddings and similarity."""
