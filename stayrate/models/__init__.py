"""Churn models on MLlib: encoding, fitting, cross-validation, saving and scoring."""
