"""Column expressions used inside the table jobs; none needs a Python UDF."""

from towerlake.functions.casting import (
    amount_from_text,
    call_date,
    call_hour,
    from_epoch_days,
    from_epoch_ms,
    from_epoch_us,
    int_from_text,
    is_integer_text,
    is_uuid,
    parse_call_time,
)
from towerlake.functions.json_fields import (
    json_map,
    key_absent,
    key_is_null,
    parsed_once,
    text_or_default,
)

__all__ = [
    "amount_from_text", "call_date", "call_hour", "from_epoch_days", "from_epoch_ms",
    "from_epoch_us", "int_from_text", "is_integer_text", "is_uuid", "parse_call_time",
    "json_map", "key_absent", "key_is_null", "parsed_once", "text_or_default",
]
