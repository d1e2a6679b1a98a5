"""Column expressions shared by the sources and operators."""

from linework.functions.fields import (INT_FIELD_PATTERN, field, int_field,
                                       split_fields, split_pair)
from linework.functions.placement import masked_hash_part, times127_part, wrap_int32
from linework.functions.tokens import TOKEN_PATTERN, fold_text, token_count, tokens

__all__ = [
    "INT_FIELD_PATTERN", "TOKEN_PATTERN", "field", "fold_text", "int_field",
    "masked_hash_part", "split_fields", "split_pair", "times127_part",
    "token_count", "tokens", "wrap_int32",
]
