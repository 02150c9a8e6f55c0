"""Decoding, cleaning and tokenising source code with built-in Spark expressions.

The cleaner is textual by design: a ``#`` deletes the rest of its line even inside a string
literal, and triple-quoted spans are removed like docstrings. The same expressions clean the
training corpus and the scanned code, so the model sees identical text in both places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from line ends, those that Python's str.strip() removes. U+FEFF and
# U+200B are not among them.
WHITESPACE = "".join(map(chr, [
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# A token is a run of two or more letters, digits or underscores, in any script.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

_REPLACEMENT = "�"
# The three bytes of U+FFFD read one byte per character.
_REPLACEMENT_AS_LATIN1 = "ï¿½"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8_ignore(content: Column | str) -> Column:
    """Decode bytes as UTF-8, dropping every byte that is not part of a valid sequence.

    ``make_valid_utf8`` marks bad bytes with U+FFFD, which cannot be told apart from a
    genuine U+FFFD in the text. The bytes are therefore split at genuine U+FFFD sequences
    first, each piece is repaired and stripped of markers, and the pieces are rejoined.
    """
    as_latin1 = F.decode(_col(content), "ISO-8859-1")
    pieces = F.split(as_latin1, _REPLACEMENT_AS_LATIN1, -1)
    repaired = F.transform(
        pieces,
        lambda p: F.replace(
            F.make_valid_utf8(F.encode(p, "ISO-8859-1").cast("string")),
            F.lit(_REPLACEMENT), F.lit("")),
    )
    return F.array_join(repaired, _REPLACEMENT)


def normalize_newlines(text: Column | str) -> Column:
    """Text-mode line ends: CRLF and lone CR become LF."""
    return F.regexp_replace(_col(text), "\r\n?", "\n")


def decode_source(content: Column | str) -> Column:
    """Bytes of a staged file to the text a repository scan reads."""
    return normalize_newlines(decode_utf8_ignore(content))


# Well-formed UTF-8 characters of several bytes, as bytes read one per character, by their length.
MULTIBYTE_CHARACTERS = {
    2: r"[\xC2-\xDF][\x80-\xBF]",
    3: r"(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]",
    4: r"(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}",
}


def invalid_utf8_offset(content: Column | str) -> Column:
    """Length of the longest well-formed start of ``content``; null if all of it is well-formed.

    Well-formed characters are overwritten with as many letters, so the first byte above 127
    that is left begins the first bad one.
    """
    rest = F.decode(_col(content), "ISO-8859-1")
    for length, pattern in MULTIBYTE_CHARACTERS.items():
        rest = F.regexp_replace(rest, pattern, "x" * length)
    return (F.nullif(F.regexp_instr(rest, F.lit(r"[^\x00-\x7F]")), F.lit(0)) - 1).cast("bigint")


def strip_comments(text: Column | str) -> Column:
    """Delete each ``#`` and the rest of its line (LF ends a line; CR does not)."""
    return F.regexp_replace(_col(text), "#[^\n]*", "")


def strip_triple_quoted(text: Column | str) -> Column:
    """Delete shortest triple-double-quoted spans, then triple-single-quoted ones."""
    once = F.regexp_replace(_col(text), '(?s)""".*?"""', "")
    return F.regexp_replace(once, "(?s)'''.*?'''", "")


def flatten_lines(text: Column | str) -> Column:
    """Trim every line, drop blank lines and join the rest with one space.

    The time grows with the length of the text, however long its runs of white space are.
    """
    lines = F.transform(F.split(_col(text), "\n", -1), lambda line: F.btrim(line, F.lit(WHITESPACE)))
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def clean_code(text: Column | str) -> Column:
    """Comments, then triple-quoted strings, then line flattening, in that order."""
    return flatten_lines(strip_triple_quoted(strip_comments(text)))


# SQL text of the tokeniser and the unigram+bigram terms. The model pipeline embeds this
# statement, so scoring tokenises exactly as training did.
BIGRAMS_SQL = (
    "zip_with(slice({tok}, 1, greatest(size({tok}) - 1, 0)), "
    "slice({tok}, 2, greatest(size({tok}) - 1, 0)), (a, b) -> concat(a, ' ', b))"
)


def tokens_sql(col: str) -> str:
    return f"regexp_extract_all(lower(coalesce({col}, '')), r'{TOKEN_PATTERN}', 0)"


def terms_sql(tokens_col: str) -> str:
    return f"concat({tokens_col}, {BIGRAMS_SQL.format(tok=tokens_col)})"


def tokenize(text: Column | str) -> Column:
    """Lowercased runs of two or more word characters, in order."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(text), F.lit(""))),
                                F.lit(TOKEN_PATTERN), 0)


def word_ngrams(tokens: Column | str) -> Column:
    """All tokens, followed by each adjacent pair joined by one space."""
    tok = _col(tokens)
    n = F.greatest(F.size(tok) - 1, F.lit(0))
    bigrams = F.zip_with(F.slice(tok, 1, n), F.slice(tok, 2, n),
                         lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(tok, bigrams)


def token_trigrams(tokens: Column | str) -> Column:
    """Distinct consecutive token triples, joined by spaces (tokens hold no spaces)."""
    tok = _col(tokens)
    n = F.greatest(F.size(tok) - 2, F.lit(0))
    triples = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.concat_ws(" ", F.element_at(tok, i), F.element_at(tok, i + 1),
                              F.element_at(tok, i + 2)))
    return F.when(n > 0, F.array_distinct(triples)).otherwise(F.array().cast("array<string>"))


def relative_path(abs_path: Column | str, root: Column | str) -> Column:
    """Remove every occurrence of the checkout root, then leading slashes and backslashes."""
    stripped = F.replace(_col(abs_path), _col(root), F.lit(""))
    return F.regexp_replace(stripped, r"^[/\\]+", "")
