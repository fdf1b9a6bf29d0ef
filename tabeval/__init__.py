"""tabeval: model evaluation and experiment analytics on Spark."""
