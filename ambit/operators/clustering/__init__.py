"""Cluster center selection, evaluation and refinement."""
