"""CSV field text handling: quotes, null tokens and header names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that the CSV read turns into NULL (the pandas 2.x defaults for
# ``read_csv``), matched against the whole field after quotes are removed.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def unquote_field(field: Column) -> Column:
    """Strip the quotes of the section that opens a field and undouble those inside it.

    Text after the closing quote is kept; a field that opens without a quote is unchanged.
    """
    inner = F.regexp_extract(field, r'^"((?:[^"]++|"")*+)"?+', 1)
    after = F.regexp_extract(field, r'(?s)^"(?:[^"]++|"")*+"(.*)$', 1)
    return F.when(field.startswith('"'), F.concat(F.regexp_replace(inner, '""', '"'), after)).otherwise(field)


def null_tokens_to_null(value: Column) -> Column:
    """NULL for a null token, the text unchanged otherwise."""
    return F.when(~value.isin(*NULL_TOKENS), value)


def normalize_header_name(raw: Column) -> Column:
    """Trim surrounding white space, lower-case, and turn each space into '_'.

    Accents, hyphens and other punctuation are kept, and several spaces give
    several underscores.
    """
    trimmed = F.regexp_replace(raw, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), " ", "_")
