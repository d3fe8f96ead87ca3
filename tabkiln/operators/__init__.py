"""Operators on named columns: Spark ML estimators and transformers, and analyses that return DataFrames."""
