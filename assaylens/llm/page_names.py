"""Keyword heuristics that classify elements by their class names, ids and roles."""

import re

# Keywords that always indicate boilerplate.
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs complementary "
    "contentinfo disqus masthead nav navbar pagination popup promo sidebar signup sponsored "
    "toolbar widget".split()
)
# Keywords that usually indicate boilerplate but can also be an article's topic.
_WEAK_BOILERPLATE_WORDS = frozenset(
    "alert banner comment comments consent cookie cookies footer gdpr header menu modal navigation "
    "newsletter notice related replies reply share sharing social sponsor subscribe".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | _WEAK_BOILERPLATE_WORDS
# Keywords that usually indicate the main content.
_CONTENT_WORDS = frozenset("article content entry main post story text".split())
# Keywords that describe a position or container type rather than a topic.
_LAYOUT_WORDS = _CONTENT_WORDS | frozenset(
    "area articles bar block body bottom box button buttons container form global icons inner item "
    "items left link links list media message page panel posts primary reader right section site "
    "slot stories sub table thread title top user wrap wrapper".split()
)

_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


def _words(names: str) -> set[str]:
    return {word.lower() for word in _WORD_PATTERN.findall(names)}


def find_boilerplate_words(names: str) -> frozenset[str]:
    """Return the words in `names` that may indicate boilerplate."""
    return _BOILERPLATE_WORDS & _words(names)


def has_boilerplate_name(names: str) -> bool:
    """Return True for a boilerplate name like `share-bar`, but not a topic like `market-share`."""
    candidates = (
        _words(name) for name in names.split() if find_boilerplate_words(name)
    )
    return any(
        words & _STRONG_BOILERPLATE_WORDS or words - _BOILERPLATE_WORDS <= _LAYOUT_WORDS
        for words in candidates
    )


def has_content_name(names: str) -> bool:
    """Return whether `names` contains a main content keyword."""
    return bool(names and _words(names) & _CONTENT_WORDS)
