"""DataFrame operators: splits, features, transforms, diagnostics, metrics, history."""
