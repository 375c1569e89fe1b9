"""Column expressions shared by the operators."""

from linetally.functions.split import field_at, split_fields, split_trailing, split_words
from linetally.functions.labels import key_label, null_as_text
from linetally.functions.codec import decode_utf8, is_decodable

__all__ = [
    "decode_utf8",
    "field_at",
    "is_decodable",
    "key_label",
    "null_as_text",
    "split_fields",
    "split_trailing",
    "split_words",
]
