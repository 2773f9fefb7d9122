"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame with an integer `doc_id` and a string
`text`. They select the required columns first, so extra columns cannot cause name collisions.
Null text is treated as empty. Nothing else in the library depends on this package.
"""
