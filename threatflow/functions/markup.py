"""Extract ``img`` and ``script`` tags from HTML with Spark's built-in regex functions.

Pages are by far the largest input, so they are parsed entirely in the JVM. The patterns follow the
HTML5 tokenizer. Their possessive quantifiers avoid backtracking and recursion, so runtime is linear
in page size and malicious markup cannot overflow the stack.
"""

from __future__ import annotations

import html
import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    conv,
    decode,
    format_string,
    from_json,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)

WHITESPACE = "\t\n\f\r "

_SPACE = r"\t\n\f\r "
_TAG_NAME_END = rf"(?=[{_SPACE}/>])"
_EQUALS = rf"(?>[{_SPACE}]*=[{_SPACE}]*)"
_VALUE = rf"""(?:"[^"]*"?|'[^']*'?|[^{_SPACE}>]*)"""
_ATTRIBUTE = rf"[^{_SPACE}/>][^{_SPACE}/>=]*(?:{_EQUALS}{_VALUE})?"
_ATTRIBUTES = rf"(?:[{_SPACE}/]+|{_ATTRIBUTE})*+"

# In a script, "<!--" starts an escaped section where a nested "<script>" consumes the next end tag.
_SCRIPT_END = rf"</script{_TAG_NAME_END}"
_IN_ESCAPED_SECTION = rf"(?!-->|{_SCRIPT_END})"
_NESTED_SCRIPT = (
    rf"<script{_TAG_NAME_END}(?:{_IN_ESCAPED_SECTION}.)*+(?:{_SCRIPT_END})?"
)
_ESCAPED_SECTION = rf"<!(?=--)(?:{_IN_ESCAPED_SECTION}(?:{_NESTED_SCRIPT}|.))*+"
_SCRIPT_BODY = rf"(?:[^<]+|{_ESCAPED_SECTION}|(?!{_SCRIPT_END})<)*+"

# Non-asset constructs that can follow "<". Tags inside them are treated as plain text.
_COMMENT = r"!--(?:-?>|(?:[^-]+|-(?!-!?>))*+)"
_DECLARATION = r"(?:[!?]|/(?![a-z]))[^>]*"
_RAW_TEXT_TAGS = ("style", "title", "textarea", "iframe", "xmp", "noembed", "noframes")
_RAW_TEXT = "|".join(
    rf"{name}{_TAG_NAME_END}{_ATTRIBUTES}(?:[^<]+|<(?!/{name}{_TAG_NAME_END}))*+"
    for name in _RAW_TEXT_TAGS
)
_PLAINTEXT_ELEMENT = rf"plaintext{_TAG_NAME_END}.*+"
_SPECIAL_TAGS = "|".join(("img", "script", "plaintext", *_RAW_TEXT_TAGS))
_OTHER_TAG = rf"(?:/|(?!(?:{_SPECIAL_TAGS}){_TAG_NAME_END}))[a-z][^{_SPACE}/>]*(?:>|{_ATTRIBUTES})"
_NON_ASSET_MARKUP = rf"{_OTHER_TAG}|{_COMMENT}|{_DECLARATION}|{_RAW_TEXT}|{_PLAINTEXT_ELEMENT}|(?![a-z])"
_SKIPPED_MARKUP = rf"(?:<(?:{_NON_ASSET_MARKUP})[^<]*|[^<]+)*+"

_NEXT_ASSET = (
    rf"(?is)\G{_SKIPPED_MARKUP}<(img{_ATTRIBUTES}>|script{_ATTRIBUTES}>{_SCRIPT_BODY})"
)
_FIRST_SRC = (
    rf"(?i)^(?:img|script)(?:[{_SPACE}/]+|(?!src[{_SPACE}/>=]){_ATTRIBUTE})*+src{_EQUALS}"
    rf"""["']?((?<=")[^"]*|(?<=')[^']*|[^{_SPACE}>]*)"""
)
_TAG_BODY = rf"(?is)^(?:img|script){_ATTRIBUTES}>(.*)"

# Matches an entity after its "&". In an attribute, a name without ";" is plain text if "=" follows.
_ENTITY = r"^(#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[0-9a-zA-Z]++(?:;|(?!=)))"
# Lookup of named entities, plus the numeric references that HTML remaps to other code points.
_ENTITY_MAP_JSON = json.dumps(
    html5
    | {f"#{code}": html.unescape(f"&#{code};") for code in (0, *range(0x80, 0xA0))}
)


def extract_asset_tags(page: Column | str) -> Column:
    """Extract ``img`` and ``script`` start tags without the ``<``; scripts include their body."""
    return regexp_extract_all(page, lit(_NEXT_ASSET), 1)


def pack_asset_tags(page: Column | str) -> Column:
    """Join the output of :func:`extract_asset_tags` into one string to reduce shuffle size.

    HTML normalizes carriage returns to line feeds, so a carriage return is a safe delimiter.
    """
    return array_join(extract_asset_tags(_normalize_newlines(page)), "\r")


def unpack_asset_tags(packed_tags: Column | str) -> Column:
    return split(packed_tags, "\r")


def is_script_tag(tag: Column | str) -> Column:
    return substring(tag, 1, 1).isin("s", "S")


def extract_tag_src(tag: Column | str) -> Column:
    """Return the first ``src`` value without decoding entities, or an empty string if absent."""
    return _normalize_newlines(regexp_extract(tag, _FIRST_SRC, 1))


def extract_tag_body(tag: Column | str) -> Column:
    """Return the body of a ``script`` tag, or an empty string for an ``img`` tag."""
    return _normalize_newlines(regexp_extract(tag, _TAG_BODY, 1))


def _normalize_newlines(text: Column | str) -> Column:
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def trim_whitespace(text: Column | str) -> Column:
    return btrim(text, lit(WHITESPACE))


def decode_entities(value: Column) -> Column:
    """Decode named and numeric HTML entities in an attribute value."""
    decoded_fragments = transform(
        split(value, "&"),
        lambda fragment, index: when(index == 0, fragment).otherwise(
            _decode_entity_fragment(fragment)
        ),
    )
    # Fast path: nearly all URLs use "&" only in "&amp;" and "&name=", and skip full decoding.
    return (
        when(~value.contains("&"), value)
        .when(
            value.rlike(r"&(?!amp;|[0-9a-zA-Z]++=)"), array_join(decoded_fragments, "")
        )
        .otherwise(replace(value, lit("&amp;"), lit("&")))
    )


def _decode_entity_fragment(fragment: Column) -> Column:
    """Decode ``"&" + fragment``, where ``fragment`` contains no ampersand."""
    entity = regexp_extract(fragment, _ENTITY, 1)
    decimal_digits = regexp_extract(fragment, r"^#0*([0-9]{1,7})(?![0-9])", 1)
    hex_digits = regexp_extract(fragment, r"(?i)^#x0*([0-9a-f]{1,6})(?![0-9a-f])", 1)
    code_point = coalesce(
        decimal_digits.try_cast("int"), conv(hex_digits, 16, 10).try_cast("int")
    )
    is_numeric = entity.startswith("#")
    lookup_value = try_element_at(
        from_json(lit(_ENTITY_MAP_JSON), "map<string,string>"),
        when(is_numeric, concat(lit("#"), code_point)).otherwise(entity),
    )
    decoded = coalesce(lookup_value, when(is_numeric, _code_point_to_char(code_point)))
    suffix = substr(fragment, length(entity) + 1)
    return coalesce(concat(decoded, suffix), concat(lit("&"), fragment))


def _code_point_to_char(code_point: Column) -> Column:
    """Convert a code point to its character, or to the replacement character if it is invalid."""
    is_valid = (code_point <= 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    encoded = unhex(format_string("0000FEFF%08X", code_point))
    return when(is_valid, decode(encoded, "UTF-32")).otherwise(
        "\N{REPLACEMENT CHARACTER}"
    )
