"""Alternative rankings that address the limitations of the two cumulative models, and sketch-based estimates."""
