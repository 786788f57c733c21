"""Pluggable acoustic and text models."""
