"""NumPy kernels that run inside a task on a single bounded-size block of points."""
