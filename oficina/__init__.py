"""Spark jobs for a network of youth centres.

The package validates raw operational extracts (students, classes, enrollments,
attendance, waitlist, staff, grants and spending), screens admissions, answers
operational reports, loads a star-schema warehouse idempotently and publishes
dropout-risk, retention and spending marts.  Every job is a DataFrame
transformation built from Spark's own functions.
"""

__version__ = "0.1.0"
