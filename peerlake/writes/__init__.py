"""Validated write path for review, grading and XP requests."""
