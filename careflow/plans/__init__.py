"""Measure stages, reports and data-quality jobs built from the operators."""
