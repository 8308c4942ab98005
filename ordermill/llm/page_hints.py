"""Derive an element's selector path segment and likely page role from its HTML start tag."""

from __future__ import annotations

import enum
import functools
import itertools
import re
from typing import NamedTuple

Role = enum.Enum("Role", "UNSEEN ADVERT FURNITURE HEADER ARTICLE MAIN PLAIN")

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure running text. All other block-level elements are containers.
FLOW_TAGS = HEADING_TAGS | {
    *"address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
}

# Tag names and ARIA roles, grouped by the page role they indicate.
SEMANTIC_NAMES = {
    Role.UNSEEN: "audio button canvas datalist label object select svg template video",
    Role.FURNITURE: "alert alertdialog aside complementary contentinfo dialog fieldset footer form menu menubar nav "
    "navigation search toolbar",
    Role.HEADER: "banner header",
    Role.ARTICLE: "article",
    Role.MAIN: "main",
}
# Keywords commonly found in the classes and ids of non-article elements.
CONVENTIONAL_NAMES = {
    Role.ADVERT: "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored",
    Role.FURNITURE: "alert aside banner breadcrumb breadcrumbs byline comment commentlist comments consent cookie "
    "cookies copyright discussion disqus foot footer gdpr login menu meta modal nav navbar navigation newsletter "
    "notice overlay pager pagination popular popup rail recommended related replies reply respond responses search "
    "share sharing side sidebar signup social submenu subnav subscribe tags toolbar trending widget widgets",
    Role.HEADER: "head header masthead topbar",
}
# Affixes joined to those keywords without a hyphen, as in "mainmenu" and "sharebar".
PREFIXES = "bottom global left main page right site top"
SUFFIXES = "area banner bar box buttons container form links list notice panel posts section slot wrap wrapper"
_ROLE_BY_SEMANTIC_NAME = {
    name: role for role, names in SEMANTIC_NAMES.items() for name in names.split()
}
_NAME_VARIANTS_BY_ROLE = {
    role: frozenset(
        map(
            "".join,
            itertools.product(
                ["", *PREFIXES.split()], words.split(), ["", *SUFFIXES.split()]
            ),
        )
    )
    for role, words in CONVENTIONAL_NAMES.items()
}

_ATTRIBUTE = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HINT_ATTRIBUTE = re.compile("class|id|role|style|itemprop|hidden", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
# Classes that common style sheets expose only to screen readers, on keyboard focus or on hover.
_HIDDEN_CLASS = re.compile(
    r"sr-only|visually-?hidden|screen-reader-text|skip-?link|headerlink", re.IGNORECASE
)
_ARTICLE_BODY = re.compile(
    r"(?:article|entry|post|story)[-_]*(?:body|content|text)", re.IGNORECASE
)
# Classes that describe one page's state or topic instead of the layout.
_PAGE_SPECIFIC_CLASS = re.compile(
    r"(?:has|is|no|with|tag|topic|category|format|lang|status)[-_]", re.IGNORECASE
)
_SERIAL_NUMBER = re.compile(r"(?<=[-_])(?=[a-f]*+\d)[a-f\d]++(?![a-z])|\d{3,}")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED = re.compile(r"\d[A-Za-z]")
MAX_CACHED_LENGTH = 300


class Hints(NamedTuple):
    """An element's classes, normalized selector segment (``step``, e.g. ``div#post-*.story``), role and id slug."""

    classes: str
    step: str
    role: Role
    anchor: str


def slugify(text: str) -> str:
    """Lowercase the text and keep only letters, so that a heading matches an id generated from it."""
    return "".join(filter(str.isalpha, text.lower()))


def get_hints(tag: str, attributes: str) -> Hints:
    """Return the hints for a start tag. Tags repeat across a site's pages, so all but very long ones are cached."""
    attributes = attributes if attributes and _HINT_ATTRIBUTE.search(attributes) else ""
    return (
        _parse_hints_cached if len(attributes) <= MAX_CACHED_LENGTH else _parse_hints
    )(tag, attributes)


def _parse_hints(tag: str, attributes: str) -> Hints:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(attributes))
    }
    classes = sorted(
        {
            name
            for name in attrs.get("class", "").split()
            if not _PAGE_SPECIFIC_CLASS.match(name)
        }
    )
    # Ignore heading ids, which are generated from the heading text.
    ids = [] if tag in HEADING_TAGS else attrs.get("id", "").split()
    selector = _SERIAL_NUMBER.sub("*", ".".join(["#".join([tag, *ids]), *classes]))
    role = _infer_role(tag, attrs, [*ids, *classes, *attrs.get("itemprop", "").split()])
    return Hints(" ".join(classes), selector, role, slugify("".join(ids)))


_parse_hints_cached = functools.lru_cache(8_192)(_parse_hints)


def _infer_role(tag: str, attrs: dict[str, str], names: list[str]) -> Role:
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return Role.UNSEEN
    if any(map(_HIDDEN_CLASS.fullmatch, names)):
        return Role.UNSEEN
    semantic_role = _ROLE_BY_SEMANTIC_NAME.get(
        attrs.get("role", "").lower()
    ) or _ROLE_BY_SEMANTIC_NAME.get(tag, Role.PLAIN)
    if semantic_role not in (Role.ARTICLE, Role.PLAIN):
        return semantic_role
    if any(map(_ARTICLE_BODY.fullmatch, names)):
        return Role.ARTICLE
    parts = (
        part
        for name in names
        for part in re.split("[-_]", name)
        if not _GENERATED.search(part)
    )
    words = {word.lower() for part in parts for word in _WORD.findall(part)}
    return next(
        (role for role, variants in _NAME_VARIANTS_BY_ROLE.items() if words & variants),
        semantic_role,
    )
