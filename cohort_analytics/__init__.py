"""Cohort analytics: Spark jobs for a volunteer tutoring programme."""
