"""Training, persistence and inference for the tree models."""
