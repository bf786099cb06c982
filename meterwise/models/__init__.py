"""Classifiers, regressors, forecasting models and hyperparameter search."""
