"""Helpers for string columns and identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|"
WHITESPACE = " \t\r\n"

# The Russian alphabet and its transliteration for travel documents (ICAO Doc 9303).
_CYRILLIC = "АБВГДЕЁЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ"
_LATIN = "A,B,V,G,D,E,E,ZH,Z,I,I,K,L,M,N,O,P,R,S,T,U,F,KH,TS,CH,SH,SHCH,IE,Y,,E,IU,IA"


def join_fields(*fields: Column | str) -> Column:
    """Concatenate fields with ``|``, without escaping. Nulls and their separators are omitted."""
    return F.concat_ws(SEPARATOR, *fields)


def is_blank(text: Column) -> Column:
    """Return whether text is null, empty, or only spaces, tabs and line breaks."""
    return text.isNull() | (F.ltrim(text, F.lit(WHITESPACE)) == "")


def romanize(text: Column) -> Column:
    """Uppercase text and transliterate Cyrillic letters using the ICAO passport rules."""
    transliterations = dict(zip(_CYRILLIC, _LATIN.split(","), strict=True))
    single_char_map = {
        letter: latin for letter, latin in transliterations.items() if len(latin) == 1
    }
    text = F.translate(
        F.upper(text), "".join(single_char_map), "".join(single_char_map.values())
    )
    for letter, latin in transliterations.items():
        if letter not in single_char_map:
            text = F.replace(text, F.lit(letter), F.lit(latin))
    return text


def code_to_number(code: Column) -> Column:
    """Encode a code as a bigint, prefixed with 1 to preserve leading zeros.

    Returns null unless the code consists of 1 to 18 digits.
    """
    return F.when(
        code.rlike(r"\A[0-9]{1,18}\z"), F.concat(F.lit("1"), code).cast("bigint")
    )


def number_to_code(number: Column) -> Column:
    """Decode a number produced by ``code_to_number`` back to the original code."""
    return F.substr(number.cast("string"), F.lit(2))


def quoted(name: str) -> str:
    """Quote a name as a single Spark identifier, so dots and special characters are literal."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))
