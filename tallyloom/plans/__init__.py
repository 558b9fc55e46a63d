"""Analyses organized by domain.

Within a domain, each analysis is a function from DataFrames to a DataFrame. ``jobs`` runs them on a
directory of raw tables, and ``sql`` provides a reference query to validate each exact result.
"""
