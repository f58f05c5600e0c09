"""Skew-resistant DataFrame transformations, designed so that no single key can overload a task."""
