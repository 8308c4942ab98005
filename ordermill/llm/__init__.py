"""Text corpus preprocessing for language model training.

Each operator takes DataFrames and has its own module. ``queries`` applies them to a directory of corpus
tables. The rest of the library does not depend on this package.
"""
