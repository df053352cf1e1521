"""Datasets for the planning dashboard."""
