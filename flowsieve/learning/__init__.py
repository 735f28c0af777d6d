"""Machine learning models trained on cleaned flows."""
