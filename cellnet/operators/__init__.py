"""Relational tensor operators: DataFrame in, DataFrame out."""
