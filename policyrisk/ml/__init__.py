"""Gradient-boosted classifiers: data-parallel fitting, tuning and scoring."""
