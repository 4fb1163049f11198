"""Column expressions shared by all operators."""
from contextlens.functions.tokens import (
    TOKEN_PATTERN,
    WHITESPACE_CLASS,
    code_points,
    tokenize,
)

__all__ = [
    "TOKEN_PATTERN",
    "WHITESPACE_CLASS",
    "code_points",
    "tokenize",
]
