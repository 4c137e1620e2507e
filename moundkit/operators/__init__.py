"""DataFrame-to-DataFrame operators: labelling, features, games, model."""
