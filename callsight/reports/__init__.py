"""Read-only reports over the inputs and the result tables."""
