"""End-to-end jobs: scoring, evaluation, pruning, ingestion and training."""
