"""Jobs that fit a model to analyzed posts and apply it."""
