"""Product, booking, purchase and experiment analytics as PySpark jobs.

Each layer depends only on those listed before it:

- ``functions``: column expressions.
- ``sources``: schemas, readers, writers and mutable tables.
- ``operators``: domain-agnostic DataFrame operators that handle data skew.
- ``plans``: analyses and batch jobs, grouped by subject area.
- ``models`` and ``streaming``: predictive models and streaming versions of the reports.
"""

__version__ = "0.1.0"
