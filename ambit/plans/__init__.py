"""End-to-end jobs: each reads its input, runs operators and writes its results."""
