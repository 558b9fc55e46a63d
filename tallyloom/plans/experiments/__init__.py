"""Website A/B test analysis.

The unit of analysis is the user, because one user's events are not independent. Effects are
treatment minus control, tests are two-sided, and undefined statistics are null.
"""
