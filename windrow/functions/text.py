"""Column functions for tokenizing text and decoding text files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from windrow.functions.binary import decode_text

# Only these delimit words. Vertical tabs, no-break spaces and punctuation are part of a word.
WHITE_SPACE = r"[ \t\n\r\f]+"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def words(text: Column | str, separator: str = WHITE_SPACE) -> Column:
    """Split ``text`` on the regular expression ``separator`` and drop empty tokens."""
    return F.array_remove(F.split(text, separator), "")


def lower_case(text: Column | str) -> Column:
    """Lowercase ``text`` using Unicode rules, regardless of the executor's locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def word_count(text: Column | str, separator: str = WHITE_SPACE) -> Column:
    """Return the number of words including duplicates, or null if ``text`` is null."""
    return F.array_size(words(text, separator)).cast("long")


def unique_words(text: Column | str, separator: str = WHITE_SPACE) -> Column:
    """Return the distinct words by binary comparison, or null if ``text`` is null."""
    return F.array_distinct(words(text, separator))


def file_text(content: Column) -> Column:
    """Decode file content as UTF-8, stripping one leading BOM. Return null if it is invalid."""
    bom_length = len(BYTE_ORDER_MARK)
    has_bom = F.substring(content, 1, bom_length) == F.lit(BYTE_ORDER_MARK)
    body = F.when(
        has_bom, F.substring(content, bom_length + 1, F.length(content))
    ).otherwise(content)
    return decode_text(body)
