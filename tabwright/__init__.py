"""Tabwright: train and evaluate binary classifiers on Spark from disparate tabular files."""

__version__ = "0.1.0"
