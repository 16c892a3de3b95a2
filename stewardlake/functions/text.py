"""Column expressions for free text, filenames and model responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

# All code points with the Unicode White_Space property. Spark's `trim` only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8 bytes, replacing invalid sequences with U+FFFD. Spark's `decode` would fail the job instead."""
    return make_valid_utf8(content.cast("string"))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def file_suffix(filename: Column) -> Column:
    """Return the lowercase extension with its dot, or '' for null and names such as 'notes', 'notes.' and '.txt'."""
    return coalesce(lower(regexp_extract(filename, r"(?s).(\.[^.]+)\z", 1)), lit(""))


def first_select_statement(reply: Column) -> Column:
    """Extract the text from the first 'SELECT' through the next semicolon, without code fences; null if no match."""
    # The semicolon is optional in the regex so that a reply without one is scanned once, not once per 'select'.
    statement = regexp_extract(
        regexp_replace(reply, "(?i)```(sql)?", ""), "(?i)SELECT[^;]*;?", 0
    )
    return when(statement.endswith(";"), statement)


def strip_code_fences(reply: Column) -> Column:
    """Remove Markdown code fences and surrounding whitespace from a model response."""
    return strip_white_space(replace(replace(reply, lit("```sql")), lit("```")))
