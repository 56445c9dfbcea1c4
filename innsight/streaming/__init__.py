"""Continuous jobs over delivered files, with progress kept in checkpoints."""
