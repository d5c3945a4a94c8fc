"""Skew-resistant DataFrame operators that keep partitions balanced despite hot keys."""
