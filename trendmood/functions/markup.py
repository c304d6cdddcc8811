"""Lenient HTML parser for finding elements and their text in a page. Runs on executors.

An element is represented by the index of its start tag in the page's tag list, and its descendants
are the indices up to its end. No tree is built, and short tags are cached per worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from html.entities import html5

ROOT_NODE = -1

# HTML void elements have no content and no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>?"""
_MARKUP_RE = re.compile(
    rf"""(<(?:
        !--.*?(?:-->|\Z)
      | (?i:script(?=[\s/>]){_TAG_REST}(?:(?<=/>)|.*?(?:</script\s*>|\Z)))
      | (?i:style(?=[\s/>]){_TAG_REST}(?:(?<=/>)|.*?(?:</style\s*>|\Z)))
      | [a-zA-Z]{_TAG_REST}
      | [/!?][^>]*+>?
    ))""",
    re.DOTALL | re.VERBOSE,
)
_TAG_NAME_RE = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)
_ENTITY_RE = re.compile(r"&(?:#\w+;?|([a-zA-Z0-9]+[;=]?))")
_EMPTY_SELECTOR: frozenset[str] = frozenset()
_MAX_CACHED_TAG_LENGTH = 512


def parse_selector(selector: str) -> frozenset[str]:
    """Parse space-separated `name`, `.class` and `attribute=value` terms that must all match."""
    return frozenset(selector.split())


def _unescape_attribute_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute. Names must match in full, so `&region=` is preserved."""
    name = entity[1]
    return html5.get(name, entity[0]) if name else unescape(entity[0])


def _parse_tag(tag: str) -> tuple[frozenset[str], str | None, str | None]:
    """Parse a tag into (selector terms, name of element left open, name of element closed)."""
    name_match = _TAG_NAME_RE.match(tag)
    if name_match is None or not tag.endswith(">"):
        return _EMPTY_SELECTOR, None, None
    name = name_match[2].lower()
    if name_match[1] or name in ("script", "style"):
        return _EMPTY_SELECTOR, None, name
    attributes, end = {}, name_match.end()
    for attr_match in _ATTRIBUTE_RE.finditer(tag, end):
        value = attr_match[2] or attr_match[3] or attr_match[4] or ""
        attributes[attr_match[1].lower()] = _ENTITY_RE.sub(
            _unescape_attribute_entity, value
        )
        end = attr_match.end()
    terms = [name, *(f"{key}={value}" for key, value in attributes.items())]
    terms += ["." + class_name for class_name in attributes.get("class", "").split()]
    is_self_closing = name in _VOID_ELEMENTS or tag.endswith("/>", end)
    return frozenset(terms), None if is_self_closing else name, None


def make_cached_tag_parser():
    """Return an LRU-cached tag parser for `Page`, since site templates repeat the same tags.

    Long tags bypass the cache: a script, comment or inline image is a single tag of unbounded size.
    """
    cached_parse = lru_cache(maxsize=4096)(_parse_tag)
    return lambda tag: (
        cached_parse(tag) if len(tag) <= _MAX_CACHED_TAG_LENGTH else _parse_tag(tag)
    )


class Page:
    """A parsed HTML page.

    Comments, scripts and styles are ignored. An unclosed element ends with its parent.
    """

    def __init__(self, html: str, tag_parser=_parse_tag):
        tokens = _MARKUP_RE.split(html)
        tags = list(map(tag_parser, tokens[1::2]))
        self._text_after = tokens[2::2]
        self._marks = [tag[0] for tag in tags]
        # The extra last entry is the end index of ROOT_NODE.
        self._ends = ends = [*range(len(tags)), len(tags)]
        name_stack, start_stack = [], []
        for index, (_, opened_name, closed_name) in enumerate(tags):
            if opened_name:
                name_stack.append(opened_name)
                start_stack.append(index)
            elif closed_name and closed_name in name_stack:
                ends[start_stack.pop()] = index
                while name_stack.pop() != closed_name:
                    ends[start_stack.pop()] = index
        for start in start_stack:
            ends[start] = len(tags)

    def descendants(self, element: int, selector: frozenset[str]) -> list[int]:
        """Return the matching descendants at any depth, in document order."""
        tag_terms = self._marks
        return [
            index
            for index in range(element + 1, self._ends[element])
            if selector <= tag_terms[index]
        ]

    def children(self, element: int | None, selector: frozenset[str]) -> Iterator[int]:
        """Yield the matching direct children, in document order."""
        if element is not None:
            index = element + 1
            while index < self._ends[element]:
                if selector <= self._marks[index]:
                    yield index
                index = self._ends[index] + 1

    def first(self, element: int | None, *selectors: frozenset[str]) -> int | None:
        """Descend to the first match of each selector in turn; return None if one has no match."""
        if element is None:
            return None
        tag_terms = self._marks
        for selector in selectors:
            for index in range(element + 1, self._ends[element]):
                if selector <= tag_terms[index]:
                    element = index
                    break
            else:
                return None
        return element

    def text(self, element: int | None) -> str | None:
        """Return all nested text, with entities decoded."""
        if element is None:
            return None
        return "".join(map(unescape, self._text_after[element : self._ends[element]]))

    def attribute(self, element: int | None, name: str) -> str | None:
        terms = _EMPTY_SELECTOR if element is None else self._marks[element]
        prefix = name + "="
        return next(
            (term[len(prefix) :] for term in terms if term.startswith(prefix)), None
        )
