"""Iterative graph algorithms on edge tables.

Each iteration is written to the shared checkpoint directory. This truncates the lineage, so losing
an executor requires recomputing at most part of one iteration.
"""
