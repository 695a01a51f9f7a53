"""Meter profiling and fraud risk ranking. Scores prioritise inspections and are not proof of fraud."""
