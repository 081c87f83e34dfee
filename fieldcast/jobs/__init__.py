"""End-to-end jobs that take DataFrames or input directories and return models and scores."""
