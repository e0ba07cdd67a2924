"""Training data preparation for language models: filtering, deduplication, mixing and packing."""
