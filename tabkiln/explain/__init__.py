"""Model explainability: feature importances, Shapley values, local surrogates and partial dependence."""
