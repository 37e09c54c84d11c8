"""Whole queries and jobs: table folders or files in, DataFrames or written folders out."""
