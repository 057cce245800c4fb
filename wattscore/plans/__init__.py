"""Composed jobs: the accuracy report, its stage counts and its publication."""
