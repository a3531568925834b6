"""Column expressions used by the operators; all are built-in Spark expressions."""

from staylens.functions.dates import batch_timestamp, date_form, is_canonical_date, lenient_date
from staylens.functions.stays import (
    STAY_LABELS,
    is_warm,
    most_popular,
    stay_label,
    stay_nights,
    stay_type,
)
from staylens.functions.text import (
    decode_utf8,
    is_id,
    is_number,
    lenient_integer,
    second_line,
    split_exact,
    to_id,
    to_number,
)

__all__ = [
    "STAY_LABELS",
    "batch_timestamp",
    "date_form",
    "decode_utf8",
    "is_canonical_date",
    "is_id",
    "is_number",
    "is_warm",
    "lenient_date",
    "lenient_integer",
    "most_popular",
    "second_line",
    "split_exact",
    "stay_label",
    "stay_nights",
    "stay_type",
    "to_id",
    "to_number",
]
