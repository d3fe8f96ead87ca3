"""Model training, evaluation, tuning and ensembling."""
