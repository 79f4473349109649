"""Lightweight models for imputing missing order data and detecting anomalous input files."""
