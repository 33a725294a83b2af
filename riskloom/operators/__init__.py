"""Reusable DataFrame operators the score jobs are composed of."""
