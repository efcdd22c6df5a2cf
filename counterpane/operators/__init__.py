"""DataFrame operators of the panel counterfactual study."""
