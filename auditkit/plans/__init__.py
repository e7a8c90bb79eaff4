"""Ready-made jobs assembled from the operators."""
