"""Tokenize commit messages and source files into words, bigrams and lines."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    sort_array,
    split,
    transform,
    translate,
    when,
    zip_with,
)

_WORD = "[a-z]{3,}"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def lines(text: Column | str) -> Column:
    """Split text on line feeds. No other character is treated as a line terminator."""
    return split(text, "\n")


def words(text: Column | str) -> Column:
    """Extract sequences of three or more ASCII letters, lowercased and in order."""
    return regexp_extract_all(ascii_lower(text), lit(_WORD), 0)


def word_set(text: Column | str) -> Column:
    """Return the sorted distinct words in the text, or an empty array for null."""
    return coalesce(sort_array(array_distinct(words(text))), array())


def bigram_set(text: Column | str) -> Column:
    """Return the distinct word bigrams, each joined by a space. Bigrams do not span lines."""

    def to_bigrams(line_words: Column) -> Column:
        next_words = F.slice(line_words, 2, array_size(line_words))
        return zip_with(line_words, next_words, lambda a, b: concat(a, lit(" "), b))

    bigrams_by_line = transform(transform(lines(text), words), to_bigrams)
    return array_distinct(array_compact(flatten(bigrams_by_line)))
