"""Parse strings from POS exports into typed values. Every conversion returns null for invalid input."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.calendar import is_valid_time
from starmart.schema import AMOUNT_TYPE

# Missing-value markers written by POS systems and spreadsheets.
MISSING_VALUES = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "<NA>", "#N/A")

# Formats used by the chain's own POS systems. These have fast, strict parsers; other formats use Spark's parser.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")
TIME_FORMATS = ("H:mm[:ss[.fraction]]", "h:mm:ss AM/PM")

_FIELD_AND_COMMA = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE](?:\+?+\d++|-0*\d{1,4}))?+ *+\z"
)
# Matches zero times any power of ten, or a negative exponent so large that evaluating it would stall the task.
_ZERO_OR_UNDERFLOW_PATTERN = (
    r"\A *[+-]?(?:(?:0++\.?0*|\.0+)[eE]\+?|(?:\d++\.?\d*|\.\d+)[eE]-0*+\d{4})\d+ *\z"
)
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_MONTH_FIRST_DATE = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"
_TIME_24_HOURS = (
    r"\A(?:(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?|24:00(?::00(?:\.0+)?)?)\z"
)
_TIME_12_HOURS = r"\A(?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
_FULL_TIME_FORMAT = "HH:mm:ss.SSSSSS"


def _unquote(field: Column) -> Column:
    length = F.length(field)
    unquoted = F.replace(F.substring(field, 2, length - 2), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"') & field.endswith('"') & (length > 1), unquoted
    ).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields.

    ``from_csv`` would truncate or pad the line to fit a schema, hiding the actual field count.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def nullify_missing_values(fields: Column) -> Column:
    """Replace missing-value markers with null in an array of fields."""
    return F.transform(
        fields, lambda field: F.when(~field.isin(*MISSING_VALUES), field)
    )


def _to_decimal(text: Column, decimal_type: str) -> Column:
    return F.coalesce(
        F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(decimal_type)),
        F.when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), F.lit(0).cast(decimal_type)),
    )


def to_amount(text: Column) -> Column:
    """Parse a decimal with optional sign, exponent and space padding, rounding half away from zero to ten places."""
    return _to_decimal(text, AMOUNT_TYPE.simpleString())


def to_quantity(text: Column) -> Column:
    """Parse a decimal such as ``7.0`` as an integer, rounding half away from zero."""
    return _to_decimal(text, "decimal(10,0)").try_cast("int")


def to_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first matching Spark pattern in ``formats``. Month names are case-insensitive."""
    iso = F.when(text.rlike(_ISO_DATE), text)
    month_first = F.when(
        text.rlike(_MONTH_FIRST_DATE),
        F.regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2"),
    )
    fast_paths = dict(zip(DATE_FORMATS, (iso, month_first)))

    def parse(pattern: str) -> Column:
        if pattern in fast_paths:
            return fast_paths[pattern].try_cast("date")
        parsed_date = F.try_to_date(text, pattern)
        return F.when(F.year(parsed_date).between(1, 9999), parsed_date)

    return F.coalesce(*map(parse, formats))


def to_time(text: Column, formats: Sequence[str] = TIME_FORMATS) -> Column:
    """Parse a time using the first matching format and normalize it to ``HH:mm:ss`` plus any non-zero fraction.

    The 24-hour format accepts ``24:00:00``. Formats other than the two defaults are Spark patterns, and match
    case-insensitively.
    """
    hour = F.substring_index(text, ":", 1)
    suffix = F.substr(text, F.instr(text, ":"))
    hour_of_day = hour.try_cast("int") % 12 + F.when(text.endswith("PM"), 12).otherwise(
        0
    )
    from_12_hours = F.concat(
        F.lpad(hour_of_day.cast("string"), 2, "0"), F.substring(suffix, 1, 6)
    )
    from_24_hours = F.concat(
        F.lpad(hour, 2, "0"),
        F.rpad(suffix, 6, ":00"),
        F.regexp_extract(text, r"\.\d*[1-9]", 0),
    )
    parsed_24_hours = F.when(is_valid_time(text), text).when(
        text.rlike(_TIME_24_HOURS), from_24_hours
    )
    fast_paths = dict(
        zip(
            TIME_FORMATS,
            (parsed_24_hours, F.when(text.rlike(_TIME_12_HOURS), from_12_hours)),
        )
    )

    def parse(pattern: str) -> Column:
        if pattern in fast_paths:
            return fast_paths[pattern]
        return F.regexp_replace(
            F.date_format(F.try_to_timestamp(text, F.lit(pattern)), _FULL_TIME_FORMAT),
            r"\.?0+\z",
            "",
        )

    return F.coalesce(*map(parse, formats))
