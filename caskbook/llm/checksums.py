"""Checksum and range validation expressions that reject false positives among pattern-matched identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    passes_luhn = (
        _array_sum(F.transform(F.reverse(_digit_values(match)), luhn_value)) % 10 == 0
    )
    return F.when(
        F.length(_extract_digits(match)).between(13, 19), passes_luhn
    ).otherwise(False)


def is_iban(match: Column) -> Column:
    """Validate an IBAN's length and mod-97 checksum (first four characters moved to the end, letters as 10 to 35)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    compact = F.replace(match, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    return F.length(compact).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def is_routing_number(match: Column) -> Column:
    """Validate a US bank routing number: the digit sum with repeating weights 3, 7, 1 must be a multiple of 10."""
    weights = F.array(F.lit(3), F.lit(7), F.lit(1))
    return (
        _array_sum(
            F.transform(
                _digit_values(match), lambda digit, index: digit * weights[index % 3]
            )
        )
        % 10
        == 0
    )


def is_ssn(match: Column) -> Column:
    """Check that a US Social Security number is outside the ranges that are never issued."""
    return ~match.rlike(r"^(000|666|9)|-00-|-0000$")


def is_ipv4(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def has_phone_length(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _digit_values(match: Column) -> Column:
    return F.transform(
        F.split(_extract_digits(match), ""), lambda digit: F.ascii(digit) - ord("0")
    )


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)
