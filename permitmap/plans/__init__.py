"""End-to-end jobs. Each public job takes ``(spark, location)``, where ``location``
is the folder holding the source tables, and returns a DataFrame."""
