"""Column expressions used inside the table operators."""

from clinic_warehouse.functions.columns import (
    add_days,
    clinic_code,
    date_key,
    date_labels,
    default_missing,
    fit_text,
    full_name,
    hours_worked,
    repair_time,
    text_attribute,
    time_of_day,
    visit_timestamp,
)

__all__ = [
    "add_days",
    "clinic_code",
    "date_key",
    "date_labels",
    "default_missing",
    "fit_text",
    "full_name",
    "hours_worked",
    "repair_time",
    "text_attribute",
    "time_of_day",
    "visit_timestamp",
]
