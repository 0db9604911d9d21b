"""NumPy kernels that tasks run on batches of rows, as Spark has no convolution or recurrence."""
