"""SQL expressions for strict date and time parsing and calendar parts, independent of the session time zone."""

from tallywell.functions.answers import ordinal_encode, recode
from tallywell.functions.sql import literal

MINUTES_PER_DAY = 1440
DAYS_PER_YEAR = 365.2425
# A bedtime before 13:00 is treated as after midnight.
EARLIEST_EVENING_MINUTE = 13 * 60
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
# Maps each calendar part to the Spark function that extracts it. Weeks are ISO weeks and Monday is day 0.
CALENDAR_PARTS = {
    "month": "month",
    "quarter": "quarter",
    "week": "weekofyear",
    "day_of_week": "weekday",
    "day_of_month": "day",
    "day_of_year": "dayofyear",
}

_HOUR_AND_MINUTE = r"(0?[1-9]|1[0-2]):[0-5][0-9]"
_TIMESTAMP_12H = rf"\A(?!0000)[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} {_HOUR_AND_MINUTE}:[0-5][0-9] [aApP][mM] CES?T\z"
_CLOCK_12H = rf"\A{_HOUR_AND_MINUTE}[aApP][mM]\z"
_ISO_TIMESTAMP = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def parse_timestamp_12h(text: str) -> str:
    """Parse a string like '2020/06/09 2:05:31 pm CEST' to a wall-clock timestamp; null if malformed or invalid."""
    seconds_and_suffix = f"substring_index({text}, ':', -1)"
    fields = (
        _try_cast_int(f"substr({text}, 1, 4)"),
        _try_cast_int(f"substr({text}, 6, 2)"),
        _try_cast_int(f"substr({text}, 9, 2)"),
        _hour_of_day(
            f"substring_index(substr({text}, 12), ':', 1)",
            f"substr({seconds_and_suffix}, 4, 1)",
        ),
        _try_cast_int(f"substr(substring_index({text}, ':', -2), 1, 2)"),
        _try_cast_int(f"substr({seconds_and_suffix}, 1, 2)"),
    )
    return f"if({text} RLIKE {literal(_TIMESTAMP_12H)}, try_make_timestamp_ntz({', '.join(fields)}), NULL)"


def date_from_parts(year: str, month_name: str, day: str) -> str:
    """Build a date from a year, an English month name and a day; null if the date is invalid."""
    month = f"{ordinal_encode(month_name, MONTHS)} + 1"
    midnight = f"try_make_timestamp_ntz({_try_cast_int(year)}, {month}, {_try_cast_int(day)}, 0, 0, 0)"
    return f"if({year} BETWEEN 1 AND 9999, date({midnight}), NULL)"


def parse_minute_of_day_12h(text: str) -> str:
    """Parse a string like '10:30pm' to minutes since midnight; null for any other format."""
    hour = _hour_of_day(f"substring_index({text}, ':', 1)", f"substr({text}, -2, 1)")
    minute = _try_cast_int(f"substr({text}, -4, 2)")
    return f"if({text} RLIKE {literal(_CLOCK_12H)}, {hour} * 60 + {minute}, NULL)"


def parse_minute_of_day_iso(text: str) -> str:
    """Parse a string like '1900-01-01 22:30:00' to minutes since midnight; null for any other format."""
    hour = _try_cast_int(f"substr({text}, 12, 2)")
    minute = _try_cast_int(f"substr({text}, 15, 2)")
    return f"if({text} RLIKE {literal(_ISO_TIMESTAMP)}, {hour} * 60 + {minute}, NULL)"


def bed_minute(minute_of_day: str) -> str:
    """Convert a bedtime to minutes since the start of the previous day."""
    return f"(pmod({minute_of_day} - {EARLIEST_EVENING_MINUTE}, {MINUTES_PER_DAY}) + {EARLIEST_EVENING_MINUTE})"


def waking_minute(minute_of_day: str) -> str:
    """Convert a wake-up time to minutes since the start of the previous day."""
    return f"({minute_of_day} + {MINUTES_PER_DAY})"


def elapsed_hours(start_minute: str, end_minute: str) -> str:
    return f"(({end_minute} - {start_minute}) / 60D)"


def clock_hour(minute: str) -> str:
    return f"int({minute} div 60 % 24)"


def half_hour_flag(minute: str) -> str:
    """Build a flag that is 1 at half past the hour, 0 on the hour and null otherwise."""
    return recode(f"{minute} % 60", {0: 0, 30: 1})


def age_in_years(birth_date: str, as_of_date: str) -> str:
    """Compute age in whole years using the average year length, so 365 days still yields 0."""
    return (
        f"int(floor(datediff({as_of_date}, {birth_date}) / {literal(DAYS_PER_YEAR)}))"
    )


def calendar_parts(date: str, prefix: str) -> dict[str, str]:
    """Return an expression for each calendar part of a date, keyed by ``<prefix>_<part>``."""
    return {
        f"{prefix}_{part}": f"{function}({date})"
        for part, function in CALENDAR_PARTS.items()
    }


def format_timestamp_seconds(timestamp: str) -> str:
    """Format a TIMESTAMP_NTZ like '2020-06-09 14:05:31', truncating fractional seconds."""
    return f"substring_index(string({timestamp}), '.', 1)"


def _try_cast_int(digits: str) -> str:
    return f"try_cast({digits} AS int)"


def _hour_of_day(hour_digits: str, meridiem_letter: str) -> str:
    return f"({_try_cast_int(hour_digits)} % 12 + if({meridiem_letter} IN ('p', 'P'), 12, 0))"
