"""Column expressions shared by the datasets and scores."""
