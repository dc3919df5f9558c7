"""Column expressions: keys, scale conversions, recodes and UTC calendar helpers."""

from ticketlens.functions.columns import (
    NULL_KEY_PART,
    coalesce_default,
    id_to_string,
    rating_to_score,
    score_to_rating,
    sentinel_to_null,
    surrogate_key,
    utc_date,
    utc_month,
)

__all__ = [
    "NULL_KEY_PART",
    "coalesce_default",
    "id_to_string",
    "rating_to_score",
    "score_to_rating",
    "sentinel_to_null",
    "surrogate_key",
    "utc_date",
    "utc_month",
]
