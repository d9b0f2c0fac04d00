"""Parsers for the two input line formats. Neither uses quoting, escaping or trimming, and ids are always strings.

* sales line: ``epoch#cust_id#amount``
* customer line: ``cust_id#name#address[#rest]``, where the address ends in the customer's state

The field extractors never raise, but their results are only meaningful for well-formed lines.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import MAX_EPOCH, MIN_EPOCH

DELIMITER = "#"
STATE_LENGTH = 2

# A cast alone would accept whitespace around a number, so validate with a regex first.
INTEGER_PATTERN = "[+-]?[0-9]++"
_INTEGER_ONLY_PATTERN = rf"\A{INTEGER_PATTERN}\z"
_SALE_PATTERN = rf"\A{INTEGER_PATTERN}#[^#]*#{INTEGER_PATTERN}\z"
# Fast path for nearly all lines: a ten-digit epoch and an amount of up to nine digits are always in range.
_COMMON_SALE_PATTERN = r"\A[0-9]{10}#[^#]*#-?[0-9]{1,9}\z"
_THREE_FIELDS_PATTERN = r"\A[^#]*#[^#]*#"
_CUSTOMER_PATTERN = rf"{_THREE_FIELDS_PATTERN}[^#]{{{STATE_LENGTH}}}"


def field(line: Column, position: int) -> Column:
    """Extract the field at the 1-based ``position``. The line must have at least that many fields."""
    prefix = F.substring_index(line, DELIMITER, position)
    return prefix if position == 1 else last_field(prefix)


def last_field(line: Column) -> Column:
    """Return the text after the last delimiter."""
    return F.substring_index(line, DELIMITER, -1)


def text_after(line: Column, num_delimiters: int) -> Column:
    """Return all text after the given number of delimiters, or null if the line has fewer."""
    return F.get(F.split(line, DELIMITER, num_delimiters + 1), num_delimiters)


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # Spark lowercases pure ASCII byte by byte, which is many times faster than translate().
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def sale_fields(line: Column) -> dict[str, Column]:
    """Parse a sales line into typed fields, keyed by name."""
    return {
        "epoch": field(line, 1).try_cast("bigint"),
        "cust_id": field(line, 2),
        "amount": last_field(line).try_cast("int"),
    }


def is_sale(line: Column) -> Column:
    """Check whether a line is a valid sale in the years 1 to 9999 with a signed 32-bit amount. Never null."""
    fields = sale_fields(line)
    in_range = (
        fields["epoch"].between(MIN_EPOCH, MAX_EPOCH) & fields["amount"].isNotNull()
    )
    return F.coalesce(
        line.rlike(_COMMON_SALE_PATTERN) | (line.rlike(_SALE_PATTERN) & in_range),
        F.lit(False),
    )


def sale_fault(line: Column) -> Column:
    """Return the first validation error for a sales line, or null if it is valid."""
    epoch = field(line, 1)
    is_valid_epoch = epoch.rlike(_INTEGER_ONLY_PATTERN) & epoch.try_cast(
        "bigint"
    ).between(MIN_EPOCH, MAX_EPOCH)
    return F.when(
        ~is_sale(line),
        _format_error_reason(line)
        .when(is_valid_epoch, "bad_amount")
        .otherwise("bad_epoch"),
    )


def customer_fields(line: Column) -> dict[str, Column]:
    """Parse a customer line into fields keyed by name, taking the state from the end of the address."""
    address = field(line, 3)
    return {
        "cust_id": field(line, 1),
        "name": field(line, 2),
        "address": address,
        "rest": text_after(line, 3),
        "state": F.substring(address, -STATE_LENGTH, STATE_LENGTH),
    }


def is_valid_customer_line(line: Column) -> Column:
    """Check whether a line has an address long enough to end in a state code. Never null."""
    return F.coalesce(line.rlike(_CUSTOMER_PATTERN), F.lit(False))


def customer_fault(line: Column) -> Column:
    """Return the first validation error for a customer line, or null if it is valid."""
    return F.when(
        ~is_valid_customer_line(line),
        _format_error_reason(line).otherwise("short_address"),
    )


def _format_error_reason(line: Column) -> Column:
    return F.when(line.isNull() | (line == ""), "empty").when(
        ~line.rlike(_THREE_FIELDS_PATTERN), "too_few_fields"
    )
