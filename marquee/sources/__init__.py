"""Readers that load feed responses, hourly CSV files, page-view dumps and stored tables as typed DataFrames."""
