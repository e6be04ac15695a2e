"""Column expressions shared by the jobs. Every function takes and returns a
``Column`` so it stays inside Spark's generated code."""
from quaystone.functions.text import (
    cast_text_to_number,
    full_name,
    round_to_whole_decimal,
    truncate_utf8_bytes,
)
from quaystone.functions.time import (
    calendar_parts,
    epoch_millis_to_date,
    epoch_millis_to_timestamp,
)

__all__ = [
    "calendar_parts",
    "cast_text_to_number",
    "epoch_millis_to_date",
    "epoch_millis_to_timestamp",
    "full_name",
    "round_to_whole_decimal",
    "truncate_utf8_bytes",
]
