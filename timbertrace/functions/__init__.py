"""Column-level building blocks: null defaults, numbering, rounding, links."""

from .columns import (
    DEFAULT_STOCK_SEARCH,
    bucket,
    clean_comment,
    contract_number,
    date_literal,
    flag,
    is_true,
    merged_text,
    month_start,
    not_true,
    percentage,
    round_half_up,
    stock_link,
    timestamp_literal,
    waybill_number,
    whole_number_text,
    z,
)

__all__ = [
    "DEFAULT_STOCK_SEARCH", "bucket", "clean_comment", "contract_number", "date_literal", "flag",
    "is_true", "merged_text", "month_start", "not_true", "percentage", "round_half_up",
    "stock_link", "timestamp_literal", "waybill_number", "whole_number_text", "z",
]
