"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames, and ``jobs`` connects them to stored tables. This
package depends on the rest of the library, which never imports it.
"""
