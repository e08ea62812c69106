"""Tree models over encoded incidents: features, training, evaluation and selection."""
