"""Queries and jobs as functions of (spark, data_dir), composed from the operators."""
