"""Column expressions and numeric kernels for processing individual audio clips."""
