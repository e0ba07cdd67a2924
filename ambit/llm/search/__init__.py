"""Approximate nearest neighbour search over learned partitions."""
