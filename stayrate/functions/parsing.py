"""Strict parsing of string columns.

A plain cast is too lenient for billing data: it accepts ``2024-1`` as a date and ignores tabs
around a number. These parsers validate the format first and return null for malformed input,
whether or not ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

from stayrate.schema import MONEY

_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_MANTISSA_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER_PATTERN = rf"^{_MANTISSA_PATTERN}\z"
NUMBER_PATTERN = rf"^{_MANTISSA_PATTERN}(?:[eE][+-]?[0-9]++)?\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only spaces. Other whitespace is not blank."""
    return text.isNull() | (F.trim(text) == "")


def is_integer(text: Column) -> Column:
    """Return whether the text is ASCII digits with an optional sign."""
    return text.rlike(_INTEGER_PATTERN)


def is_number(text: Column) -> Column:
    """Return whether the text is ASCII digits with an optional sign, decimal point and exponent."""
    return text.rlike(NUMBER_PATTERN)


def to_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a decimal, rounding half away from zero to the type's scale; null on overflow."""
    parsed = text.try_cast(data_type)
    # A large exponent can expand to a billion digits, so check the magnitude as a double first.
    magnitude = F.abs(text.try_cast("double"))
    parsed_scientific = F.when(magnitude < 1e-39, F.lit(0).cast(data_type)).when(
        magnitude < 1e39, parsed
    )
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), parsed).when(
        is_number(text), parsed_scientific
    )


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def to_type(text: Column, data_type: DataType) -> Column:
    """Parse a string column as the data type declared in its schema."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return F.when(is_integer(text), text.try_cast(data_type))
        case DecimalType():
            return to_decimal(text, data_type)
        case DateType():
            return to_date(text)
    raise ValueError(f"no strict conversion from text to {data_type.simpleString()}")


def lifetime_total(text: Column) -> Column:
    """Parse a lifetime total as ``MONEY``: 0 if blank (not billed yet), null if malformed."""
    return F.when(is_blank(text), F.lit(0).cast(MONEY)).otherwise(
        to_decimal(F.trim(text), MONEY)
    )


def snake_case(name: Column) -> Column:
    """Convert a header to snake_case, keeping acronyms intact: StreamingTV -> streaming_tv."""
    words = F.regexp_replace(
        name, "(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_"
    )
    return F.lower(F.btrim(F.regexp_replace(words, "[^A-Za-z0-9]+", "_"), F.lit("_")))
