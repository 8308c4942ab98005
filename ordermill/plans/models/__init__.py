"""Models built from the order history, with training and scoring run on the cluster."""
