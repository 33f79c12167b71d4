"""Scalar functions (Columns) and the page-parsing UDF."""
