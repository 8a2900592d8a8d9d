"""String helpers with Java semantics: UTF-16 lengths and the 31-based hash."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def utf16_length(text: Column) -> Column:
    """Number of UTF-16 code units (characters outside the basic plane count twice)."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / F.lit(2)).cast("int")


def java_string_hash(text: Column) -> Column:
    """Java's ``String.hashCode``: h = 31 * h + unit over UTF-16 units, as a signed int.

    Built from native expressions in one linear pass: the text is cut into code
    points once, and a code point outside the basic plane contributes its two
    surrogate units.
    """
    cps = F.transform(F.regexp_extract_all(text, F.lit("(?s)."), 0), lambda c: F.ascii(c).cast("bigint"))

    def step(h, cp):
        hi = F.lit(0xD800) + F.shiftright(cp - F.lit(0x10000), 10)
        lo = F.lit(0xDC00) + (cp - F.lit(0x10000)).bitwiseAND(F.lit(0x3FF))
        pair = F.pmod(F.pmod(h * F.lit(31) + hi, F.lit(_TWO_32)) * F.lit(31) + lo, F.lit(_TWO_32))
        return F.when(cp > F.lit(0xFFFF), pair).otherwise(F.pmod(h * F.lit(31) + cp, F.lit(_TWO_32)))

    folded = F.aggregate(cps, F.lit(0).cast("bigint"), step)
    signed = F.when(folded >= F.lit(_TWO_31), folded - F.lit(_TWO_32)).otherwise(folded)
    return F.when(text.isNull(), F.lit(None)).otherwise(signed).cast("int")


# SQL bodies of the functions registered by name; they mirror the column forms above.
STRING_HASH_SQL_BODY = """
CASE WHEN s IS NULL THEN NULL
     ELSE CAST((
       aggregate(
         transform(regexp_extract_all(s, '(?s).', 0), c -> CAST(ascii(c) AS BIGINT)),
         CAST(0 AS BIGINT),
         (h, cp) -> CASE WHEN cp > 65535
                         THEN pmod(pmod(h * 31 + 55296 + shiftright(cp - 65536, 10), 4294967296) * 31
                                   + 56320 + ((cp - 65536) & 1023), 4294967296)
                         ELSE pmod(h * 31 + cp, 4294967296) END
       ) + 2147483648) % 4294967296 - 2147483648 AS INT)
END
"""


URL_PIECES_SQL_BODY = """
CASE WHEN s IS NULL THEN NULL
     WHEN s = '' THEN array('')
     ELSE slice(split(s, '[?]', -1), 1,
                CASE WHEN array_position(reverse(transform(split(s, '[?]', -1), p -> p != '')), true) > 0
                     THEN size(split(s, '[?]', -1))
                          - array_position(reverse(transform(split(s, '[?]', -1), p -> p != '')), true) + 1
                     ELSE 0 END)
END
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``string_hash``, ``utf16_length`` and ``url_pieces`` for use in SQL text.

    ``url_pieces`` returns the '?'-separated pieces of a URL with Java split
    semantics; exploding it (``SELECT ..., url_pieces(url) AS ps`` in a
    subquery, then ``LATERAL VIEW posexplode(ps)``) gives one row per piece, as
    the column form ``operators.text.url_pieces`` does.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION string_hash(s STRING) RETURNS INT RETURN "
        + STRING_HASH_SQL_BODY)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION utf16_length(s STRING) RETURNS INT RETURN "
        "CAST(octet_length(encode(s, 'UTF-16BE')) / 2 AS INT)")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION url_pieces(s STRING) RETURNS ARRAY<STRING> RETURN "
        + URL_PIECES_SQL_BODY)
