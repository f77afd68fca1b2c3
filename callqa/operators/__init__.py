"""Audit stages as DataFrame-to-DataFrame operators."""
