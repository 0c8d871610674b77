"""Column expressions used by the billing jobs.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no Python UDF is involved.
"""

from billtide.functions.dates import (
    charge_month,
    charge_reject_reason,
    is_strict_period_text,
    month_label,
    month_start,
    parse_charge_start,
    parse_iso_timestamp,
    period_date,
    period_month,
    previous_month,
    month_of,
)
from billtide.functions.money import exact, exact_sum, money
from billtide.functions.text import is_blank, sanitize_id, starts_with
from billtide.functions.urls import (
    account_url,
    container_path,
    export_path_parts,
    url_path_key,
)
from billtide.functions.jsontext import is_json_object, json_keys, nested_to_json

__all__ = [
    "account_url",
    "charge_month",
    "charge_reject_reason",
    "container_path",
    "exact",
    "exact_sum",
    "export_path_parts",
    "is_blank",
    "is_json_object",
    "is_strict_period_text",
    "json_keys",
    "money",
    "month_label",
    "month_of",
    "month_start",
    "nested_to_json",
    "parse_charge_start",
    "parse_iso_timestamp",
    "period_date",
    "period_month",
    "previous_month",
    "sanitize_id",
    "starts_with",
    "url_path_key",
]
