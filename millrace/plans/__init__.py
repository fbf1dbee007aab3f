"""The analytic jobs, each a function from input DataFrames to a result DataFrame.

Transformations do no I/O, so the same function serves batch tables and
streaming sources wherever Structured Streaming allows the operation.
"""
