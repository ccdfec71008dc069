"""Arithmetic conventions shared by all reports."""

from shelfgauge.functions.sql import literal

# Sums of doubles depend on the order of addition. Differences below this tolerance are rounding
# error and must not affect which store is reported as cheaper.
EPSILON = literal(1e-6)


def snap_to_zero(value: str) -> str:
    """Return 0 if the magnitude of `value` is below `EPSILON`, otherwise `value`."""
    return f"IF(abs({value}) < {EPSILON}, 0D, {value})"


def float_sort_key(value: str) -> str:
    """Round `value` for sorting so that floating-point error does not break ties."""
    return f"round({value}, 6)"


def percent(numerator: str, denominator: str) -> str:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return f"(try_divide({numerator}, {denominator}) * 100D)"


def format_decimal(value: str) -> str:
    """Format a double in its shortest fixed-point form, with at least one decimal place."""
    # Casting only gives fixed-point notation from 0.001 up to 10^7. Outside that range, take the
    # fewest digits that round-trip to the same double and shift the decimal point manually.
    scientific = f"""filter(
        transform(sequence(0, 16), p -> format_string(concat('%.', p, 'e'), abs({value}))),
        s -> double(s) = abs({value}))"""
    digits = "replace(substring_index(s, 'e', 1), '.')"
    point_pos = "(int(substring_index(s, 'e', -1)) + 1)"
    expanded = f"""transform({scientific}, s -> CASE
        WHEN {point_pos} <= 0 THEN concat('0.', repeat('0', -{point_pos}), {digits})
        WHEN {point_pos} >= length({digits}) THEN concat(rpad({digits}, {point_pos}, '0'), '.0')
        ELSE overlay({digits}, '.', {point_pos} + 1, 0) END)[0]"""
    signed = f"concat(IF({value} < 0, '-', ''), {expanded})"
    return f"IF(contains(string({value}), 'E'), {signed}, string({value}))"
