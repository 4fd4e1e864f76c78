"""Byte layouts of wide-column cell values, as built-in column expressions.

Layouts follow the usual big-endian conventions of wide-column stores:

- BOOLEAN: one byte, ``FF`` for true and ``00`` for false.
- TINYINT, SMALLINT, INT, BIGINT: 1, 2, 4 or 8 bytes of two's complement.
- FLOAT, DOUBLE: IEEE 754 bits, 4 or 8 bytes.
- DECIMAL(p,s): 4-byte scale, then the unscaled value as minimal two's complement.
- DATE: INT epoch days; TIMESTAMP: BIGINT epoch milliseconds.
- STRING: UTF-8; BINARY: as is.

Floating-point bits are computed arithmetically (exponent by ``log2`` with correction,
mantissa by exact power-of-two scaling), so encoding and decoding stay inside generated
JVM code rather than a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.temporal import ntz_to_epoch_millis

_HEX_DIGITS = {1: 2, 2: 4, 4: 8, 8: 16}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _dec(n: int) -> Column:
    """An exact DECIMAL(20,0) literal, also for values beyond BIGINT."""
    return F.lit(str(n)).cast("decimal(20,0)")


def int_bytes(col: Column | str, width: int) -> Column:
    """Two's complement, big-endian, ``width`` bytes (1, 2, 4 or 8)."""
    h = F.lpad(F.hex(_c(col).cast("bigint")), 16, "0")
    return F.unhex(F.substring(h, 17 - _HEX_DIGITS[width], _HEX_DIGITS[width]))


def bool_bytes(col: Column | str) -> Column:
    c = _c(col)
    return F.when(c.isNull(), F.lit(None).cast("binary")).when(c, F.unhex(F.lit("FF"))).otherwise(F.unhex(F.lit("00")))


def utf8_bytes(col: Column | str) -> Column:
    return F.encode(_c(col).cast("string"), "UTF-8")


def _float_bits(col: Column, exp_bits: int, man_bits: int) -> Column:
    """IEEE 754 bit pattern of a double, as a BIGINT (only the low 1+exp+man bits are used)."""
    bias = (1 << (exp_bits - 1)) - 1
    max_exp = (1 << exp_bits) - 1
    min_normal = 1 - bias
    x = col.cast("double")
    a = F.abs(x)
    sign_bit = 1 << (exp_bits + man_bits)
    # The sign bit of a 64-bit pattern is BIGINT's minimum; adding it sets the top bit.
    sign_lit = F.lit(str(sign_bit - (1 << 64) if sign_bit >= (1 << 63) else sign_bit)).cast("bigint")
    # The sign of a zero shows only in its text ("-0.0"); dividing by it fails under ANSI mode.
    negative = (x < 0) | ((x == 0) & x.cast("string").startswith("-"))
    sign = F.when(negative, sign_lit).otherwise(F.lit(0).cast("bigint"))
    e0 = F.floor(F.log2(a))
    e1 = F.when(F.pow(F.lit(2.0), e0) > a, e0 - 1).otherwise(e0)
    e = F.when(F.pow(F.lit(2.0), e1 + 1) <= a, e1 + 1).otherwise(e1)
    normal_m = ((a / F.pow(F.lit(2.0), e) - 1) * F.lit(float(1 << man_bits))).cast("bigint")
    sub_m = (a / F.pow(F.lit(2.0), F.lit(min_normal - man_bits))).cast("bigint")
    finite = (
        F.when(a == 0, F.lit(0).cast("bigint"))
        .when(e < min_normal, sub_m)
        .otherwise(F.shiftleft((e + bias).cast("bigint"), man_bits) + normal_m)
    )
    quiet_nan = (max_exp << man_bits) | (1 << (man_bits - 1))
    bits = (
        F.when(F.isnan(x), F.lit(quiet_nan))
        .when(a == F.lit(float("inf")), F.lit(max_exp << man_bits) + sign)
        .otherwise(finite + sign)
    )
    return F.when(x.isNull(), F.lit(None).cast("bigint")).otherwise(bits.cast("bigint"))


def double_bytes(col: Column | str) -> Column:
    """IEEE 754 double, 8 bytes big-endian."""
    return int_bytes(_float_bits(_c(col), 11, 52), 8)


def float_bytes(col: Column | str) -> Column:
    """IEEE 754 single, 4 bytes big-endian (the value is first rounded to single precision)."""
    return int_bytes(_float_bits(_c(col).cast("float").cast("double"), 8, 23), 4)


def minimal_twos_complement(unscaled: Column) -> Column:
    """Shortest big-endian two's complement of a whole number of up to 38 digits, as Java's BigInteger.toByteArray gives."""
    v = unscaled.cast("decimal(38,0)")
    # The bits of a negative number are those of -v - 1, flipped.
    size = F.when(v < 0, -v - 1).otherwise(v)
    low = F.pmod(size, _dec(1 << 64))
    high = ((size - low) / _dec(1 << 64)).cast("bigint")
    digits = F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.conv(low.cast("string"), 10, 16), 16, "0"))
    # A leading zero byte is needed only before a set top bit.
    digits = F.regexp_replace(digits, "^(00(?=[0-7]))+", "")
    return F.unhex(F.when(v < 0, F.translate(digits, "0123456789ABCDEF", "FEDCBA9876543210")).otherwise(digits))


def decimal_bytes(col: Column | str, scale: int) -> Column:
    """4-byte scale, then the unscaled value."""
    c = _c(col)
    # Written out digit by digit, as a product with a power of ten could exceed 38 digits.
    digits = F.to_char(F.abs(c), F.lit("0" * max(38 - scale, 1) + ("." + "0" * scale if scale else "")))
    unscaled = F.replace(digits, F.lit("."), F.lit("")).cast("decimal(38,0)") * F.when(c < 0, -1).otherwise(1)
    return F.when(c.isNull(), F.lit(None).cast("binary")).otherwise(
        F.concat(int_bytes(F.lit(scale), 4), minimal_twos_complement(unscaled)))


def encode_value(col: Column | str, data_type: T.DataType) -> Column:
    """Cell bytes of a column of the given Spark type."""
    c = _c(col)
    if isinstance(data_type, T.BooleanType):
        return bool_bytes(c)
    if isinstance(data_type, T.ByteType):
        return int_bytes(c, 1)
    if isinstance(data_type, T.ShortType):
        return int_bytes(c, 2)
    if isinstance(data_type, (T.IntegerType, T.YearMonthIntervalType)):
        return int_bytes(c, 4)
    if isinstance(data_type, T.LongType):
        return int_bytes(c, 8)
    if isinstance(data_type, T.DoubleType):
        return double_bytes(c)
    if isinstance(data_type, T.FloatType):
        return float_bytes(c)
    if isinstance(data_type, T.DecimalType):
        return decimal_bytes(c, data_type.scale)
    if isinstance(data_type, T.DateType):
        return int_bytes(F.unix_date(c), 4)
    if isinstance(data_type, T.TimestampNTZType):
        return int_bytes(ntz_to_epoch_millis(c), 8)
    if isinstance(data_type, T.TimestampType):
        return int_bytes(F.unix_millis(c), 8)
    if isinstance(data_type, T.BinaryType):
        return c
    if isinstance(data_type, T.StringType):
        return utf8_bytes(c)
    raise TypeError(f"no cell byte layout for {data_type.simpleString()}")


def decode_int(col: Column | str, width: int) -> Column:
    """Big-endian two's complement of exactly ``width`` bytes; other lengths give null."""
    c = _c(col)
    raw = F.conv(F.hex(c), 16, 10).cast("decimal(20,0)")
    half = _dec(2 ** (8 * width - 1))
    full = _dec(2 ** (8 * width))
    signed = F.when(raw >= half, raw - full).otherwise(raw)
    return F.when(F.length(c) == width, signed.cast("bigint"))


def _bits_to_float(bits_hex: Column, exp_bits: int, man_bits: int) -> Column:
    bias = (1 << (exp_bits - 1)) - 1
    max_exp = (1 << exp_bits) - 1
    total = 1 + exp_bits + man_bits
    raw = F.conv(bits_hex, 16, 10).cast("decimal(20,0)")
    top = _dec(2 ** (total - 1))
    sign = F.when(raw >= top, F.lit(1)).otherwise(F.lit(0))
    rest = F.when(raw >= top, raw - top).otherwise(raw).cast("bigint")
    e = F.shiftright(rest, man_bits).cast("int")
    m = rest - F.shiftleft(e.cast("bigint"), man_bits)
    mag = (
        F.when(e == 0, m.cast("double") * F.pow(F.lit(2.0), F.lit(1 - bias - man_bits)))
        .otherwise((F.lit(1.0) + m.cast("double") / F.lit(float(1 << man_bits))) * F.pow(F.lit(2.0), e - bias))
    )
    value = (
        F.when((e == max_exp) & (m != 0), F.lit(float("nan")))
        .when(e == max_exp, F.lit(float("inf")))
        .otherwise(mag)
    )
    return F.when(sign == 1, -value).otherwise(value)


def decode_double(col: Column | str) -> Column:
    c = _c(col)
    return F.when(F.length(c) == 8, _bits_to_float(F.hex(c), 11, 52))


def decode_float(col: Column | str) -> Column:
    c = _c(col)
    return F.when(F.length(c) == 4, _bits_to_float(F.hex(c), 8, 23).cast("float"))


def decode_utf8(col: Column | str) -> Column:
    c = _c(col)
    return F.when(F.length(c) > 0, F.decode(c, "UTF-8"))


def decode_bool(col: Column | str) -> Column:
    c = _c(col)
    return F.when(F.length(c) == 1, F.hex(c) != "00")
