"""Column-expression builders. Everything here returns pyspark Columns built from
Spark's own functions, so the work stays inside whole-stage code generation."""
