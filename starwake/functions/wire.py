"""SQL expressions that decode the feed's JSON wire format into typed values.

Integers, dates, timestamps and booleans rely on the JSON parser's strict type checking. Strings and prices
are parsed as variants because, unlike a plain string field, a variant preserves whether a value was
quoted. Each decoder returns null for invalid or out-of-range values.
"""

from __future__ import annotations

from starwake.schemas import MONEY, TIME, Field

# Years 1 to 9999, in days and milliseconds since the Unix epoch.
_VALID_DAYS_RANGE = "between -719162 and 2932896"
_VALID_MILLIS_RANGE = "between -62135596800000 and 253402300799999"

_BASE64_PATTERN = r"\A(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
_NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,4})?\z"
_ZERO_BASE64_PATTERN = r"\AA++=*\z"
_ZERO_PATTERN = r"\A[+-]?(0++\.?0*+|\.0++)([eE][+-]?\d++)?\z"
_SIGN_PADDING_PATTERN = r"\A(?:0+(?=0)|F+(?=F))"
_MAX_SCALE = 16_383

# Arbitrary-precision integers use 64-bit limbs of 17 decimal digits, each large enough for 14 hex digits.
_LIMB_DIGITS, _LIMB_HEX_DIGITS = 17, 14


def bind_variables(expr: str, **bindings: str) -> str:
    """Bind named variables in a SQL expression. Each binding is evaluated once and may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        expr = f"transform(array({value}), {name} -> {expr})[0]"
    return expr


def parsed_type(field: Field) -> str:
    """Return the field's data type in the JSON parsing schema."""
    return {
        "string": "variant",
        MONEY: "variant",
        "date": "bigint",
        TIME: "bigint",
    }.get(field.type, field.type)


def timestamp_from_millis(millis: str) -> str:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ, or null if outside years 1 to 9999."""
    return f"if({millis} {_VALID_MILLIS_RANGE}, timestamp_ntz '1970-01-01' + interval '0.001' second * {millis}, null)"


def decode_value(field: Field, raw: str) -> str:
    """Decode a parsed non-price field to its column type."""
    if field.type == "string":
        return _strict_cast_variant(raw, field.type)
    if field.type == "date":
        return f"if({raw} {_VALID_DAYS_RANGE}, date_from_unix_date(cast({raw} as int)), null)"
    return timestamp_from_millis(raw) if field.type == TIME else raw


def decode_price(raw: str, exact_decimal: str) -> str:
    """Decode a price encoded as a JSON number, a numeric string or {"scale": n, "value": base64}.

    The value is parsed exactly and rounded half away from zero to ten decimal places. A variant stores a JSON
    number with an exponent or more than 38 digits as a double. Only in that case is `exact_decimal`, the same
    field parsed directly as a decimal, evaluated.
    """
    magnitude = f"abs(cast({raw} as double))"
    # Applying the scale as an exponent in the string is exact, whereas decimal division would lose precision.
    # The cast counts digits added by the exponent even when the value is zero, so zeros are handled first.
    return bind_variables(
        f"""case
            when unscaled rlike r'{_ZERO_BASE64_PATTERN}' and unscaled rlike r'{_BASE64_PATTERN}' and scale is not null then 0
            when unscaled rlike r'{_BASE64_PATTERN}' and scale between -{_MAX_SCALE} and {_MAX_SCALE}
                then try_cast(concat({_decode_base64_integer("unscaled", "scale + 20")}, 'E', -scale) as {MONEY})
            when schema_of_variant({raw}) = 'DOUBLE'
                then case when {magnitude} = 0 then 0 when {magnitude} < 1e18 then {exact_decimal} end
            when cast({raw} as string) rlike r'{_ZERO_PATTERN}' then 0
            else try_cast(regexp_substr(cast({raw} as string), r'{_NUMBER_PATTERN}') as {MONEY}) end""",
        unscaled=_strict_cast_variant(f"try_variant_get({raw}, '$.value')", "string"),
        scale=_strict_cast_variant(f"try_variant_get({raw}, '$.scale')", "bigint"),
    )


def _strict_cast_variant(variant: str, data_type: str) -> str:
    return f"if(schema_of_variant({variant}) = '{data_type.upper()}', cast({variant} as {data_type}), null)"


def _decode_base64_integer(base64: str, max_digits: str) -> str:
    """Decode a big-endian two's-complement integer to a decimal string, or null if far longer than `max_digits`."""
    int64_expr = (
        "conv(lpad(nullif(padded, ''), 16, if(padded >= '8', 'F', '0')), 16, -10)"
    )
    big_integer_expr = bind_variables(
        f"if(length(digits) <= {max_digits}, {_decode_big_hex_integer('digits')}, null)",
        digits=f"regexp_replace(padded, r'{_SIGN_PADDING_PATTERN}', '')",
    )
    return bind_variables(
        f"if(length(padded) <= 16, {int64_expr}, {big_integer_expr})",
        padded=f"hex(unbase64({base64}))",
    )


def _decode_big_hex_integer(digits: str) -> str:
    """Convert a two's-complement hex integer of any length to a decimal string using long multiplication.

    For each hex digit, multiply every limb by 16 and add the carry from the next lower limb. Remaining carries
    are propagated while formatting the limbs, along with the +1 required for two's-complement negation.
    """
    is_negative = f"{digits} >= '8'"
    base = 10**_LIMB_DIGITS
    magnitude = f"if({is_negative}, translate({digits}, '0123456789ABCDEF', 'FEDCBA9876543210'), {digits})"
    limbs = f"""aggregate(
        split({magnitude}, ''),
        array_repeat(0L, cast(length({digits}) / {_LIMB_HEX_DIGITS} as int) + 1),
        (limbs, digit) -> transform(limbs, (limb, place) ->
            limb * 16 % {base} + if(place = 0, bigint(conv(digit, 16, 10)), limbs[place - 1] * 16 div {base})))"""
    return f"""aggregate(
        {limbs},
        struct(if({is_negative}, 1L, 0L) as carry, '' as text),
        (done, limb) -> struct(
            (limb + done.carry) div {base} as carry,
            lpad(string((limb + done.carry) % {base}), {_LIMB_DIGITS}, '0') || done.text as text),
        done -> if({is_negative}, '-', '') || done.text)"""
