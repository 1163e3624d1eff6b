"""Graph models for importance grading, type prediction, link prediction and term embeddings."""
