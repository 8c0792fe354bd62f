"""Distributed training and scoring of decision trees, logistic models and neural networks."""
