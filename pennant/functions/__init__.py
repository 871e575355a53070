"""Column expressions: JVM-side, codegen-friendly building blocks."""

from pennant.functions.grading import fixed3, quartile_zone, score_band
from pennant.functions.text import (
    WHITESPACE_CHARS,
    WHITESPACE_CLASS,
    decimal_text,
    entity_key,
    feed_date,
    finite,
    finite_number,
    nan_to_null,
    strip_outer_space,
    whole_number,
)

__all__ = [
    "WHITESPACE_CHARS",
    "WHITESPACE_CLASS",
    "decimal_text",
    "entity_key",
    "feed_date",
    "finite",
    "finite_number",
    "fixed3",
    "nan_to_null",
    "quartile_zone",
    "score_band",
    "strip_outer_space",
    "whole_number",
]
