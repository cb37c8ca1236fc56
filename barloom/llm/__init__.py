"""Text corpus preprocessing for language model training.

Nothing else in barloom depends on this subpackage. See ``README.md`` in this directory for usage.
"""
