"""Model training on the feature grid with Spark ML: tree ensembles, stacking, a neural net, importance."""
