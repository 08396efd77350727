"""Traffic targets, reproducible splits, the random forest and its evaluation metrics."""
