"""Date and timestamp expressions."""

# Lineage and audit timestamps are UTC regardless of the session time zone.
UTC_NOW = "timestampadd(MICROSECOND, unix_micros(current_timestamp()), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def date_key(date_expr: str) -> str:
    """Convert a date to an integer key in YYYYMMDD format."""
    return f"(year({date_expr}) * 10000L + month({date_expr}) * 100 + day({date_expr}))"


def calendar_attributes(date_expr: str) -> dict[str, str]:
    """Return the date dimension attributes. Week and weekday follow ISO 8601; year is the calendar year."""
    return {
        "day": f"day({date_expr})",
        "month": f"month({date_expr})",
        "month_name": f"date_format({date_expr}, 'MMMM')",
        "quarter": f"quarter({date_expr})",
        "year": f"year({date_expr})",
        "week_of_year": f"weekofyear({date_expr})",
        "day_of_week": f"weekday({date_expr}) + 1",
        "day_name": f"date_format({date_expr}, 'EEEE')",
        "is_weekend": f"weekday({date_expr}) >= 5",
    }
