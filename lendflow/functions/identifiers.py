"""Validation and masking of identifiers and contact details. Null values fail every check."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendflow.functions.text import clean_upper, extract_digits, is_full_match

# Nine digits with the area, group and serial numbers in valid ranges.
_VALID_SSN_PATTERN = r"(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)[0-9]{4}"
_ACCOUNT_NUMBER_PATTERN = r"[A-Z]{2}[0-9]{10}"
_ZIP_CODE_PATTERN = r"[0-9]{5}(?:-[0-9]{4})?"
_TEN_DIGITS_PATTERN = r"(?:[^0-9]*+[0-9]){10}[^0-9]*+"


def normalize_ssn(ssn: Column) -> Column:
    """Remove dashes from an SSN for comparison."""
    return F.replace(ssn, F.lit("-"))


def pseudonymize(identifier: Column) -> Column:
    """Hash an identifier to an equality-preserving token for tables that must not store it.

    Each call keys the hash with a new random secret, which prevents brute-force enumeration.
    """
    return F.sha2(F.concat(F.lit(secrets.token_hex(16)), identifier), 256)


def is_valid_ssn(ssn: Column) -> Column:
    """Check whether an SSN could have been issued. Dashes are ignored anywhere; spaces are not."""
    return is_full_match(normalize_ssn(ssn), _VALID_SSN_PATTERN)


def format_ssn(ssn: Column) -> Column:
    """Format a value with exactly nine digits as ``XXX-XX-XXXX``; return others unchanged."""
    digits = extract_digits(ssn)
    formatted = F.regexp_replace(digits, "(...)(..)(....)", "$1-$2-$3")
    return F.when(F.length(digits) == 9, formatted).otherwise(ssn)


def mask_digits(text: Column, show_last: int = 4) -> Column:
    """Mask digits before the last ``show_last`` characters with ``*``, preserving formatting."""
    prefix = F.left(text, F.length(text) - show_last)
    return F.concat(
        F.regexp_replace(prefix, "[0-9]", "*"), F.right(text, F.lit(show_last))
    )


def is_valid_account(account: Column) -> Column:
    """Check whether a value is two letters followed by ten digits, ignoring case and padding."""
    return is_full_match(clean_upper(account), _ACCOUNT_NUMBER_PATTERN)


def passes_luhn(number: Column) -> Column:
    """Check whether a value's digits pass the Luhn checksum."""
    return number.isNotNull() & F.call_function("luhn_check", extract_digits(number))


def is_valid_email(email: Column) -> Column:
    """Check whether an email address contains an ``@``."""
    return email.isNotNull() & email.contains("@")


def is_valid_phone(phone: Column) -> Column:
    """Check whether a phone number contains exactly ten digits, ignoring other characters."""
    return is_full_match(phone, _TEN_DIGITS_PATTERN)


def is_valid_zip(zip_code: Column) -> Column:
    """Check whether a value is a five-digit ZIP code or a ZIP+4."""
    return is_full_match(zip_code, _ZIP_CODE_PATTERN)
