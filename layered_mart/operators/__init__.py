"""Skew-resistant DataFrame transformations. None of them sends all rows of a hot key to a single task."""
