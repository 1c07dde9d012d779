"""Fitted models used as alternatives or complements to the neighborhood model."""
