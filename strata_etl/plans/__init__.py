"""The layer graph as DataFrame plans, and the named jobs built on it."""
