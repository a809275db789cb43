"""Column expressions: every function takes and returns a ``Column`` and stays inside codegen."""
from tabkit.functions.text import count_substring, strip_punctuation, tokens

__all__ = [
    "count_substring",
    "strip_punctuation",
    "tokens",
]
