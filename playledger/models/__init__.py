"""Models trained on listening history, each with its own evaluation metrics."""
