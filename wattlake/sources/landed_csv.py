"""Parsing landed CSV files held as text in a table.

Each landed file is one row (``file_name``, ``run_date``, ``landed_at``,
``content``). Parsing is done with JVM-side expressions only:

1. The content loses a leading byte-order mark and CRLF becomes LF.
2. ``regexp_extract_all`` cuts it into records. A field may open with a
   double-quoted section that holds commas, line breaks and doubled quotes; a quote
   elsewhere is plain text. Empty lines match nothing, so blank lines are skipped,
   and an empty file has no columns and no rows.
3. ``posexplode`` turns records into rows. The first record is the header; its
   normalised names travel with every data row, so files with reordered, renamed
   or extra columns are read by name without any join. Records are then
   hash-distributed, so a very large file is parsed by many tasks.
4. Each data record is cut into fields, the wanted fields are picked by header
   position, unquoted, and null tokens become NULL. Missing trailing fields of a
   short row are NULL.

Only the cut into records runs in the task holding a file's text (a landed file
is one value); every step after the explode is a narrow projection. Files too large
for that come already cut into records, as ``csv_folders.read_csv_folders`` returns
them, and only step 4 is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.text import normalize_header_name, null_tokens_to_null, unquote_field
from wattlake.functions.validity import is_decimal_text, is_integer_text
from wattlake.sources.workspace import stored

# A quoted section may only open a field; a quote further on is plain text. What
# follows the closing quote belongs to the field, and a section left open runs to the end.
_QUOTED = r'"(?:[^"]++|"")*+"?+'
# One CSV record that is not a blank line: fields with commas between them.
_FIELD = rf'(?:{_QUOTED})?+[^,\n]*+'
RECORD_PATTERN = rf'(?<![^\n])(?=[^\n]){_FIELD}(?:,{_FIELD})*+'
# The start of a file as it lands, up to the end of its first record.
_START = rf'\A\ufeff?+(?:\r?\n)*+{_FIELD}(?:,{_FIELD})*+\n?'
# One field of a record that has been prefixed with a comma.
FIELD_PATTERN = rf',((?:{_QUOTED})?+[^,]*+)'

# Typed columns of a parsed declaration file, in output order.
CSV_COLUMNS = (
    ("annee_consommation", "bigint"),
    ("meta_categorie_activite", "string"),
    ("categorie_activite", "string"),
    ("sous_categorie_activite", "string"),
    ("nombre_declaration", "double"),
    ("surface_declaree", "double"),
    ("consommation_declaree", "double"),
    ("date_releve", "string"),
    ("code_departement", "string"),
    ("commentaire", "string"),
)

MEASURE_COLUMNS = ("annee_consommation", "nombre_declaration", "surface_declaree", "consommation_declaree")


def _clean_text(content: Column) -> Column:
    no_bom = F.when(F.startswith(content, F.lit("\ufeff")), F.substr(content, F.lit(2))).otherwise(content)
    return F.replace(no_bom, F.lit("\r\n"), F.lit("\n"))


def split_fields(record: Column) -> Column:
    """The raw field texts of one record, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def landed_records(landed: DataFrame) -> DataFrame:
    """One row per data record of every landed file.

    Columns: ``file_name``, ``run_date``, ``landed_at``, ``raw_names`` (header
    fields, unquoted), ``names`` (normalised header), ``record_no`` (1-based data
    record number) and ``fields`` (raw field texts). Records cut beforehand keep their own
    ``record_no``.
    """
    if "record" in landed.columns:
        raw = landed.where("is_header").select("file_name", F.transform(split_fields(F.col("record")), unquote_field).alias("raw_names"))
        headers = stored(raw.withColumn("names", F.transform("raw_names", normalize_header_name)), "headers")
        return landed.where("NOT is_header").join(headers, "file_name").select(
            "file_name", "run_date", "landed_at", "raw_names", "names", "record_no", split_fields(F.col("record")).alias("fields")
        )
    records = F.regexp_extract_all(_clean_text(F.col("content")), F.lit(RECORD_PATTERN), 0)
    with_header = landed.select(
        "file_name",
        "run_date",
        "landed_at",
        records.alias("_records"),
    ).select(
        "file_name",
        "run_date",
        "landed_at",
        F.transform(split_fields(F.try_element_at("_records", F.lit(1))), unquote_field).alias("raw_names"),
        "_records",
    )
    # Header names are normalised once per file, before the explode; in the
    # same projection as the generator they would be recomputed for every record.
    header_named = with_header.select(
        "file_name",
        "run_date",
        "landed_at",
        "raw_names",
        F.transform("raw_names", normalize_header_name).alias("names"),
        "_records",
    )
    named = header_named.select(
        "file_name",
        "run_date",
        "landed_at",
        "raw_names",
        "names",
        F.posexplode_outer("_records").alias("record_no", "_record"),
    )
    # Cutting a file into records happens in the task that holds its text; the
    # per-field work is then spread by record, so one very large file does not
    # leave a single task parsing all of its rows.
    spread = named.where(F.col("record_no") > 0).repartition("file_name", "record_no")
    return spread.select(
        "file_name",
        "run_date",
        "landed_at",
        "raw_names",
        "names",
        "record_no",
        split_fields(F.col("_record")).alias("fields"),
    )


def _header(content: Column) -> Column:
    """The unquoted header fields of a file's text; NULL when the file has none.

    Only the start of the text is cleaned, however long the file is.
    """
    first = F.regexp_extract(_clean_text(F.regexp_extract(content, _START, 0)), RECORD_PATTERN, 0)
    return F.when(first != "", F.transform(split_fields(first), unquote_field))


def header_variants(landed: DataFrame) -> DataFrame:
    """The distinct headers per run date: ``run_date`` and normalised ``names``, which are
    empty for a file without a header. Most dates have one or two, however many files."""
    if "record" in landed.columns:
        landed = landed.where("is_header OR record IS NULL")
        header = F.transform(split_fields(F.col("record")), unquote_field)
    else:
        header = _header(F.col("content"))
    raw = landed.select("run_date", F.coalesce(header, F.array().cast("array<string>")).alias("raw"))
    return raw.select("run_date", F.transform("raw", normalize_header_name).alias("names")).distinct()


def header_fields(landed: DataFrame) -> DataFrame:
    """One row per landed file and header field: position, raw and normalised name."""
    header = landed.select("file_name", "run_date", _header(F.col("content")).alias("raw_names"))
    return header.select(
        "file_name",
        "run_date",
        F.posexplode_outer("raw_names").alias("position", "raw_name"),
    ).where(F.col("raw_name").isNotNull()).select(
        "file_name",
        "run_date",
        (F.col("position") + 1).cast("int").alias("position"),
        "raw_name",
        normalize_header_name(F.col("raw_name")).alias("name"),
    )


def with_renamed_headers(landed: DataFrame, names: DataFrame) -> DataFrame:
    """Landed files (as whole texts) whose header fields carry new names.

    ``names`` has a row per ``file_name`` with ``renamed``, a map from normalised to new names.
    """
    text = _clean_text(F.col("content"))
    first = F.regexp_extract(text, RECORD_PATTERN, 0)

    def renamed(field: Column) -> Column:
        return F.coalesce(F.try_element_at("renamed", normalize_header_name(unquote_field(field))), field)

    header = F.array_join(F.transform(split_fields(first), renamed), ",")
    rest = F.substr(text, F.position(first, text) + F.length(first))
    content = F.when(F.col("renamed").isNotNull(), F.concat(header, rest)).otherwise(F.col("content"))
    return landed.join(names, "file_name", "left").select("file_name", "run_date", "landed_at", content.alias("content"))


def field_text(name: str) -> Column:
    """The null-token-handled text of column ``name`` in a record row, or NULL."""
    pos = F.array_position(F.col("names"), F.lit(name)).cast("int")
    raw = F.when(pos > 0, F.try_element_at(F.col("fields"), pos))
    return null_tokens_to_null(unquote_field(raw))


def typed_value(text: Column, dtype: str) -> Column:
    """Convert field text to ``dtype``; text that is not such a number is NULL."""
    if dtype == "bigint":
        return F.when(is_integer_text(text), text.try_cast("bigint"))
    if dtype == "double":
        return F.when(is_decimal_text(text), text.try_cast("double"))
    return text


def select_columns(records: DataFrame, keep, columns=CSV_COLUMNS, typed: bool = True) -> DataFrame:
    """Project record rows to ``keep`` plus the named columns, in three steps.

    Picking the raw field, unquoting it and typing it are separate projections,
    so every regular expression runs once per field; a single projection would
    repeat the shared sub-expressions for each use.
    """
    keep = list(keep)
    raw = records.select(
        *keep,
        *[
            F.when(
                F.array_position(F.col("names"), F.lit(n)) > 0,
                F.try_element_at(F.col("fields"), F.array_position(F.col("names"), F.lit(n)).cast("int")),
            ).alias(n)
            for n, _ in columns
        ],
    )
    texts = raw.select(*keep, *[unquote_field(F.col(n)).alias(n) for n, _ in columns])
    nulled = texts.select(*keep, *[null_tokens_to_null(F.col(n)).alias(n) for n, _ in columns])
    if not typed:
        return nulled
    return nulled.select(*keep, *[typed_value(F.col(n), t).alias(n) for n, t in columns])


def parse_landed_files(landed: DataFrame, columns=CSV_COLUMNS) -> DataFrame:
    """Typed rows of every landed file: file identity plus ``columns``.

    A column that a file lacks is NULL in its rows; other columns are dropped.
    Repeated lines give repeated rows.
    """
    return select_columns(landed_records(landed), ("file_name", "run_date", "landed_at", "record_no"), columns)
