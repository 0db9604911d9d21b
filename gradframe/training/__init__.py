"""Data-parallel training: examples stay on the executors, and only weight sums are transferred."""
