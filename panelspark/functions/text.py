"""Column expressions for trimming and normalising text."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, btrim, lit, substring

# Every character with the Unicode White_Space property; ``(?U)\s`` matches the same set.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim(text: Column) -> Column:
    """Remove Unicode whitespace from both ends; Spark's own ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def non_blank(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character; null for null input."""
    return text.rlike(r"(?U)\S")


def replace(text: Column, old: str, new: str = "") -> Column:
    """Replace every occurrence of a literal string."""
    return F.replace(text, lit(old), lit(new))


def truncate_label(text: Column, start: int, end: int) -> Column:
    """Truncate a chart label to positions ``start`` through ``end`` (1-based, inclusive)."""
    return substring(text, start, end - start + 1)


def fold_name(name: Column) -> Column:
    """Normalise a name by trimming, lower-casing and stripping accents.

    Spark has no Unicode normalisation, so this uses a Python UDF: apply it to distinct names.
    """

    def normalize(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text.lower())
        return "".join(
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        )

    @arrow_udf("string")
    def normalize_names(names: pa.Array) -> pa.Array:
        return pa.array(
            [text and normalize(text) for text in names.to_pylist()], pa.string()
        )

    return normalize_names(trim(name))
