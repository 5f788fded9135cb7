"""Column expressions shared by the readers, reports and writers."""

from clickreports.functions.columns import calendar_seconds, epoch_day, field_text, join_fields, strip_one_cr

__all__ = ["calendar_seconds", "epoch_day", "field_text", "join_fields", "strip_one_cr"]
