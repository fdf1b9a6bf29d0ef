"""Column helpers and shared distributed kernels."""
