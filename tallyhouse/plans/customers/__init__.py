"""Customer and purchase analytics."""
