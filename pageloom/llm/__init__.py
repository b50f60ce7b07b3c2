"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage. Its operators share these conventions:

- Ids may be null or duplicated, and duplicate rows get no special treatment. Null ids sort last.
- Null text is treated as an empty string, and text is never truncated.
- An output column replaces an input column of the same name. Unrelated input columns never affect a result.
"""
