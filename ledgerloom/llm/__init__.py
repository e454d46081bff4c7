"""Text corpus preprocessing for language model training.

Every operator reads the `doc_id` and `text` columns of a DataFrame. Nothing else in the library
depends on this package.
"""
