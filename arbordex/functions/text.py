"""Column expressions for parsing input lines and tokenizing free text."""

import string
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrow_udf,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    transform,
    translate,
    when,
)

# Matches a field's quoted and unquoted segments and its terminator; the last quote may be unclosed.
_CSV_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+"?+)*+)(?:,|\z)'
_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{Nd}]{2,}|[^\p{L}\p{M}\p{Nd} ]"


def parse_csv_fields(line: Column | str, max_fields: int) -> Column:
    """Parse up to `max_fields` leading fields of a CSV line, converting empty fields to null.

    Every double quote toggles quoting and is removed, regardless of its position. Spark's CSV
    reader does not support this dialect: it keeps doubled quotes and quotes inside a field.
    """
    fields = F.slice(
        regexp_extract_all(line, lit(_CSV_FIELD_PATTERN), 1), 1, max_fields
    )
    unquoted = transform(fields, lambda field: replace(field, lit('"')))
    return transform(unquoted, lambda field: when(field != "", field))


def ascii_upper(text: Column | str) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def words(*texts: Column | str) -> Column:
    """Return the distinct lowercase words in the given text columns, ignoring nulls."""
    text = lower(concat_ws(" ", *texts))
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def tokenize_words(text: Column | str) -> Column:
    """Split text into ordered tokens of letters, marks and digits, NFC-normalized then lowercased.

    Uses a Python UDF because Spark SQL lacks Unicode normalization and its lowercasing depends on
    the system locale.
    """

    def normalize_batch(batch):
        nfc_texts = [
            unicodedata.normalize("NFC", value or "") for value in batch.to_pylist()
        ]
        cleaned = pc.replace_substring_regex(
            pa.array(nfc_texts, pa.string()), _NON_WORD_PATTERN, " "
        )
        return pa.array(
            [value.strip(" ").lower() for value in cleaned.to_pylist()], pa.string()
        )

    return array_remove(split(arrow_udf(normalize_batch, "string")(text), " "), "")
