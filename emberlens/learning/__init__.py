"""Preprocessing, estimators, model selection and model persistence."""
