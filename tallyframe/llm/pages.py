"""Column expressions for extracting the host from a URL and the visible text from HTML."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    transform,
)

HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
WHITE_SPACE = " \t\n\x0b\x0c\r"

# HTML elements that start a new line.
BLOCK_TAGS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|hr|li|main|"
    "nav|ol|option|p|pre|section|table|td|th|title|tr|ul"
)
LINE_BREAK_PATTERN = rf"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)|/?(?:{BLOCK_TAGS})\b[^<>]*>)"
OTHER_TAG_PATTERN = r"<[A-Za-z/!?][^<>]*>"
# Common HTML entities. `&amp;` comes last to avoid double decoding.
HTML_ENTITIES = {
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&quot;": '"',
    "&lt;": "<",
    "&gt;": ">",
    "&amp;": "&",
}


def extract_host(url: Column) -> Column:
    """Extract the lowercase host name, without user info or port. Returns null if `url` has no host."""
    return nullif(lower(regexp_extract(url, HOST_PATTERN, 1)), lit(""))


def stripped(line: Column) -> Column:
    """Trim leading and trailing ASCII whitespace from `line`."""
    return btrim(line, lit(WHITE_SPACE))


def extract_visible_text(html: Column) -> Column:
    """Extract text from `html`, one line per block element, removing tags, comments, scripts, styles and blank lines."""
    text = regexp_replace(
        regexp_replace(html, LINE_BREAK_PATTERN, "\n"), OTHER_TAG_PATTERN, ""
    )
    for entity, character in HTML_ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return array_join(array_remove(transform(split(text, "\n"), stripped), ""), "\n")
