"""String expressions for file output: file name sanitizing, CSV quoting and XML escaping."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    make_valid_utf8,
    nullif,
    regexp_replace,
    replace,
    sha2,
    substring,
    when,
)

_SLUG_LENGTH = 100
_DIGEST_LENGTH = 24
# File names are limited to 255 bytes; leave room for a numeric suffix and an extension.
_NAME_BYTES = 225
# Characters that Windows or Unix forbids in a file name, or a leading one that would hide the file.
_UNSAFE_FILE_NAME_PATTERN = r'[\p{Cc}/\\:*?"<>|]|\A[. ]'

# XML special characters and their entities. The ampersand must be escaped first.
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
_INVALID_XML_CHAR_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\ufffe\uffff]"


def blank_if_null(value: Column) -> Column:
    """Cast a value to string, replacing null with the empty string."""
    return coalesce(value.cast("string"), lit(""))


def _slugify(name: Column) -> Column:
    """Convert `name` to a slug that is valid on any file system. Different names may collide."""
    slug = btrim(regexp_replace(name, "[^A-Za-z0-9]+", "_"), lit("_"))
    return coalesce(nullif(substring(slug, 1, _SLUG_LENGTH), lit("")), lit("unnamed"))


def sanitize_file_name(name: Column) -> Column:
    """Replace the unsafe characters in `name` and truncate it to the file name length limit."""
    safe_bytes = regexp_replace(name, _UNSAFE_FILE_NAME_PATTERN, "_").cast("binary")
    truncated = make_valid_utf8(substring(safe_bytes, 1, _NAME_BYTES).cast("string"))
    return coalesce(nullif(truncated, lit("")), lit("unnamed"))


def unique_file_name(name: Column, extension: str) -> Column:
    """Build a file name that is unique to `name`, even on case-insensitive file systems."""
    digest = substring(sha2(name, 256), 1, _DIGEST_LENGTH)
    return concat(_slugify(name), lit("-"), digest, lit(extension))


def csv_cell(text: Column) -> Column:
    """Format a CSV field. Null is left empty and the empty string is quoted, so both round-trip."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return blank_if_null(when(text.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(text))


def escape_xml(text: Column, replacement: str = "\ufffd") -> Column:
    """Escape text for an XML element, substituting `replacement` for invalid characters."""
    escaped = regexp_replace(
        blank_if_null(text), _INVALID_XML_CHAR_PATTERN, replacement
    )
    for character, entity in _XML_ENTITIES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped
