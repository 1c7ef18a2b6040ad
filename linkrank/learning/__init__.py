"""Models trained on the link graph. Each job evaluates its model on held-out data."""
