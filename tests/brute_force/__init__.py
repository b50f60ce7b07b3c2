"""Pure-Python reference implementations of every plan, sharing no code with the library.

Each function is named after its plan, takes tables by name as lists of dicts and returns the expected rows as tuples.
"""
