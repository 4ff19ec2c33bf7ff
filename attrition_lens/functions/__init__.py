"""Column expressions shared by the operators (all JVM-side built-ins)."""

from attrition_lens.functions.expressions import (
    is_complete,
    money_label,
    number_text,
    percent_label,
    round_half_even,
    safe_percent,
    truncate_to_long,
)

__all__ = [
    "is_complete", "money_label", "number_text", "percent_label",
    "round_half_even", "safe_percent", "truncate_to_long",
]
