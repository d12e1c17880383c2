"""Workplace-burnout analytics on Spark: cleaning, profiling, model training, evaluation and scoring."""
