"""Domain name utilities: normalize client-supplied addresses and extract domains from free text."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

# Parts of an address removed by default normalization: the scheme (with "www."), path and port.
URL_STRIP_PATTERN = r"^https?://(www\.)?|/.*$|:\d+$"
# Matches a domain-like token in lowercased text.
DOMAIN_TOKEN_PATTERN = r"([a-z0-9]([a-z0-9-]*[a-z0-9])?\.)+[a-z]{2,}"
# Matches a normalized domain that is a plain ASCII hostname.
HOSTNAME_PATTERN = r"\A[a-z0-9-]++(?:\.[a-z0-9-]++)++\z"

# DOMAIN_TOKEN_PATTERN takes quadratic time on a long word and overflows the JVM stack on a long
# label sequence, both of which a sender can craft. This equivalent pattern tries each sequence
# once and advances from one candidate TLD to the next without backtracking.
_LABEL_SEQUENCE_START = r"(?<![a-z0-9-])(?:-++|(?<![a-z0-9]\.))"
_LABEL = r"[a-z0-9][a-z0-9-]*+(?<!-)\."
_LABELS_TO_NEXT_TLD = rf"{_LABEL}(?:(?![a-z]{{2}}){_LABEL})*+(?=[a-z]{{2}})"
_DOMAIN_TOKEN_SCAN = rf"{_LABEL_SEQUENCE_START}((?:{_LABELS_TO_NEXT_TLD})++[a-z]++)"
# Matches "host/code" short links, also with a single attempt per word.
_SHORT_LINK_SCAN = r"(?:\G|(?<![A-Za-z0-9.-]))[A-Za-z0-9.-]++/[A-Za-z0-9]++"

# Obfuscation seen in messages: zero-width characters, Cyrillic homoglyphs and defanged dots.
_ZERO_WIDTH_CHARS = "\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
_CYRILLIC_HOMOGLYPHS = {
    "\N{CYRILLIC SMALL LETTER A}": "a",
    "\N{CYRILLIC SMALL LETTER IE}": "e",
    "\N{CYRILLIC SMALL LETTER O}": "o",
    "\N{CYRILLIC SMALL LETTER ER}": "p",
    "\N{CYRILLIC SMALL LETTER ES}": "c",
}
_OBFUSCATED_DOTS = ("[.]", "(dot)", "\N{IDEOGRAPHIC FULL STOP}", " . ")


def normalize_domain(address: Column | str, strict: bool = False) -> Column:
    """Normalize a raw client-supplied address to its domain.

    The default mode produces the key of every stored table. It is case-sensitive and single-pass,
    so the scheme in ``HTTP://a.test``, a bare ``www.`` and a port before a path are not handled.
    ``strict`` mode returns only the host, or null if there is none.
    """
    if not strict:
        return lower(regexp_replace(address, URL_STRIP_PATTERN, ""))
    host = regexp_extract(
        lower(trim(address)), r"^(?:https?://)?(?:www\.)?([^/?#:]*)", 1
    )
    return nullif(rtrim(host, lit(".")), lit(""))


def without_www(domain: Column | str) -> Column:
    return regexp_replace(domain, r"^www\.", "")


def url_host(url: Column | str) -> Column:
    """Return the lowercased host of an HTTP(S) URL, or an empty string for any other string."""
    return regexp_extract(lower(url), r"^https?://([^/?#:]+)", 1)


def domain_tokens(text: Column | str) -> Column:
    """Extract all matches of :data:`DOMAIN_TOKEN_PATTERN` from the lowercased text, in order."""
    return regexp_extract_all(lower(text), lit(_DOMAIN_TOKEN_SCAN), 1)


def short_link_tokens(text: Column | str) -> Column:
    """Extract all ``host/code`` links, lowercasing the host and preserving the code's case."""
    return transform(
        regexp_extract_all(text, lit(_SHORT_LINK_SCAN), 0),
        lambda link: concat_ws(
            "/", lower(substring_index(link, "/", 1)), substring_index(link, "/", -1)
        ),
    )


def deobfuscate(text: Column | str) -> Column:
    """Lowercase the text and reverse common domain obfuscation techniques."""

    # Spark has no Unicode normalization. ASCII needs none, so only non-ASCII text goes to the UDF.
    @pandas_udf("string")
    def normalize_nfkc(texts: pd.Series) -> pd.Series:
        return texts.astype("string").str.normalize("NFKC")

    text = col(text) if isinstance(text, str) else text
    non_ascii_text = when(octet_length(text) > length(text), text)
    normalized = lower(coalesce(normalize_nfkc(non_ascii_text), text))
    translated = translate(
        normalized,
        "".join(_CYRILLIC_HOMOGLYPHS) + _ZERO_WIDTH_CHARS,
        "".join(_CYRILLIC_HOMOGLYPHS.values()),
    )
    return regexp_replace(translated, "|".join(map(re.escape, _OBFUSCATED_DOTS)), ".")
