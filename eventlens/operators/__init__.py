"""Operators: plain functions ``op(df, ...) -> DataFrame`` that compose with
``DataFrame.transform``."""
