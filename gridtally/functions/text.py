"""Expressions for decoding, cleaning, classifying and formatting text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.functions.base import ColumnOrName, any_of, as_column

# The characters with Unicode's White_Space property.
_WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# cp1252 differs from ISO-8859-1 only in the bytes 0x80 to 0x9F, five of which it leaves undefined.
_CP1252_RANGE = {
    chr(byte): bytes([byte]).decode("cp1252", "ignore") for byte in range(0x80, 0xA0)
}
_CP1252_DEFINED = {
    latin1: character for latin1, character in _CP1252_RANGE.items() if character
}
_CP1252_UNDEFINED = "".join(
    latin1 for latin1 in _CP1252_RANGE if latin1 not in _CP1252_DEFINED
)


def decode_text(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8 and strip the BOM, falling back to cp1252 for the whole value. Null if both fail.

    Spark supports cp1252 only under a legacy setting, so the bytes are decoded as ISO-8859-1 and then translated.
    """
    content = as_column(content)
    utf8 = content.cast("string")
    latin1 = F.decode(content, "ISO-8859-1")
    without_bom = F.when(utf8.startswith("\ufeff"), F.substr(utf8, F.lit(2))).otherwise(
        utf8
    )
    cp1252 = F.translate(
        latin1, "".join(_CP1252_DEFINED), "".join(_CP1252_DEFINED.values())
    )
    return F.when(F.is_valid_utf8(utf8), without_bom).when(
        ~latin1.rlike(f"[{_CP1252_UNDEFINED}]"), cp1252
    )


def strip_text(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace, including the tabs and no-break spaces that ``trim`` leaves."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def slugify(text: ColumnOrName) -> Column:
    """Lowercase the text and replace spaces with underscores, for use in output names."""
    return F.replace(F.lower(text), F.lit(" "), F.lit("_"))


def classify_keywords(
    text: ColumnOrName, rules: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first label in ``rules`` with a keyword contained in the lowercased text, or ``default``."""
    lowercased = F.lower(text)
    matches = [
        F.when(any_of(map(lowercased.contains, keywords)), label)
        for label, keywords in rules.items()
    ]
    return F.coalesce(*matches, F.lit(default))


def format_measure(
    value: ColumnOrName,
    decimals: int,
    *,
    grouped: bool = False,
    prefix: str = "",
    suffix: str = "",
) -> Column:
    """Format a value as a locale-independent label such as ``1,234.50`` or ``Coal: 34.3%``.

    Up to 15 significant digits, rounding uses the double's exact value and exact ties round half to even.
    """
    formatted = F.format_number(value, decimals)
    return F.concat(
        F.lit(prefix),
        formatted if grouped else F.replace(formatted, F.lit(",")),
        F.lit(suffix),
    )
