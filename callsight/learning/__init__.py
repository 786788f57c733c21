"""Distributed model training with MLlib."""
