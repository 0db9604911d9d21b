"""Model definitions, with training and inference on DataFrames."""
