"""Column expressions: tokenizers, exact statistics and raw-line parsing."""

from sparktally.functions.text import (
    ENGLISH_STOP_WORDS,
    fold_case,
    letter_tokens,
    pipe_list,
    split_like_java,
    split_pieces,
    standard_tokens,
)

__all__ = [
    "ENGLISH_STOP_WORDS",
    "fold_case",
    "letter_tokens",
    "pipe_list",
    "split_like_java",
    "split_pieces",
    "standard_tokens",
]
