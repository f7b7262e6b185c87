"""Model training jobs. Learned artifacts and evaluation metrics on held-out days are stored as tables."""
