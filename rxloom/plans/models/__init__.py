"""Prediction and segmentation models. Predictions are scored on an out-of-time holdout period."""
