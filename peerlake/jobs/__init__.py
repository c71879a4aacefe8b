"""Batch jobs that export, restore, publish and maintain tables."""
