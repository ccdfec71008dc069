"""Text corpus preprocessing for language model training.

Each operator is a DataFrame transformation in its own module; `queries` applies them to the
stored tables. The price analytics code does not depend on this package.
"""
