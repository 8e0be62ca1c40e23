"""Expressions for parsing URLs, page titles and diagnosis codes."""

from __future__ import annotations

from collections.abc import Iterable

from staylift.functions.sql import any_of, literal

# Matches the RFC 3986 scheme and authority. Unlike `parse_url`, this accepts any string.
_URL_ORIGIN_PATTERN = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?"
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}+"


def url_origin(url: str) -> str:
    """Extract the scheme and authority, such as `https://example.org:8080`; may be empty."""
    return f"regexp_extract({url}, {literal(_URL_ORIGIN_PATTERN)}, 0)"


def url_domain(origin: str) -> str:
    """Extract the lowercased authority, including user info and port; empty if there is none."""
    return f"if(contains({origin}, '/'), lower(substring_index({origin}, '/', -1)), '')"


def url_path(url: str, origin: str) -> str:
    """Extract the URL path without leading or trailing slashes."""
    remainder = f"substr({url}, length({origin}) + 1)"
    return f"btrim(substring_index(substring_index({remainder}, '#', 1), '?', 1), '/')"


def path_depth(path: str) -> str:
    """Count the segments of a path from `url_path`, including empty inner segments."""
    return f"if({path} = '', 0, octet_length({path}) - octet_length(replace({path}, '/')) + 1)"


def contains_keyword(lowercase_text: str, keywords: Iterable[str]) -> str:
    """Check whether lowercase text contains any keyword as a substring."""
    return any_of(
        f"contains({lowercase_text}, {literal(word.lower())})" for word in keywords
    )


def title_slug(title: str) -> str:
    """Slugify a title for use in column names: ASCII letters and digits, words joined by `_`."""
    words = f"trim(regexp_replace({title}, {literal(_WHITESPACE_PATTERN)}, ' '))"
    return f"regexp_replace(replace({words}, ' ', '_'), '[^A-Za-z0-9_]', '')"


def dotless_code(code: str) -> str:
    """Remove the dots from a diagnosis code, so that `E11.9` becomes `E119`."""
    return f"replace({code}, '.')"


def broad_code_family(code: str) -> str:
    """Extract the chapter letter of a diagnosis code."""
    return f"left({code}, 1)"


def narrow_code_family(code: str) -> str:
    """Extract the three-character category of a diagnosis code."""
    return f"left({dotless_code(code)}, 3)"
