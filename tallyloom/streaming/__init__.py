"""Structured Streaming implementations of the reports.

Each report is a class that manages its own directory: ``start`` launches its streaming queries and
``read`` returns the current result. Results are written to versioned tables that skip already
committed batches, so a query can stop at any point and resume from its checkpoint without data
loss or duplicates.
"""
