"""Map a page onto the nodes of its site style tree.

An element's style is the sequence of its children's tags and classes. A node is identified by a path of styles and
slot positions within them, so the same slot of the same template has the same node id on every page of a host.
"""

import re
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

from classmill.llm.dom import HEADINGS, Block, Element, is_hidden, parse_html

# Boilerplate indicators: tags, ARIA roles, and keywords in a class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies foot "
    "footer header masthead menu nav navbar navigation newsletter notice pagination popup promo related replies "
    "share sidebar social sponsor sponsored subscribe".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Classes such as "has-sidebar" or "tag-cookies" describe the page, not the element they are set on.
_MODIFIER_CLASS = re.compile(r"^(?:category|has|no|tag)[-_]|(?:^|[-_])with[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile(r"[0-9]{2,}|(?<=[-_])[0-9]\b")
# Adjacent prose elements share one slot in a style. Otherwise no two articles would have the same style.
_PROSE_TAGS = HEADINGS | frozenset("blockquote dd dt li p pre tr".split())

# Weight of text outside the page's article or main element.
_OUTSIDE_WEIGHT = 0.3


class _ElementContext(NamedTuple):
    """An element with its node id, its parent's node id and style, and features derived from the enclosing markup."""

    element: Element | Block
    node: int
    parent: int
    style: int
    weight: float
    in_main: bool
    is_body_text: bool


def page_layout(host: str, html: str) -> dict:
    """Return the page's content ``nodes``, their parents' ``styles``, and its ``blocks``, each with its node index.

    Each node has a markup ``weight`` from 0 (boilerplate) to 1. ``is_body_text`` is true if the path from the page's
    article to the node contains only plain elements. Its ``contents`` are the hashes and sizes of its distinct blocks.
    """
    nodes: dict[int, tuple[int, _ElementContext, set]] = {}
    blocks = []
    for context in _iter_text_contexts(parse_html(html), _hash(host)):
        text, link_density = context.element
        index, _, contents = nodes.setdefault(
            context.node, (len(nodes), context, set())
        )
        if context.weight:
            contents.add((_hash(text), len(text), round(link_density * len(text))))
        blocks.append((index, text))
    return {
        "nodes": [
            (ctx.node, ctx.parent, ctx.weight, ctx.is_body_text, sorted(texts))
            for _, ctx, texts in nodes.values()
        ],
        "styles": sorted({(ctx.parent, ctx.style) for _, ctx, _ in nodes.values()}),
        "blocks": blocks,
    }


def _iter_text_contexts(root: Element, host_hash: int) -> Iterator[_ElementContext]:
    cues = _Cues(root)
    stack = [
        _ElementContext(
            root, host_hash, 0, 0, _OUTSIDE_WEIGHT if cues.main else 1.0, False, False
        )
    ]
    while stack:
        context = stack.pop()
        if isinstance(context.element, Block):
            yield context
        else:
            stack += reversed(_child_contexts(context, cues))


def _child_contexts(context: _ElementContext, cues: "_Cues") -> list[_ElementContext]:
    children = context.element.children
    if len(children) == 1 and isinstance(children[0], Block):
        return [_ElementContext(children[0], *context[1:])]

    slots, child_slots = [], []
    for child in children:
        signature = "" if isinstance(child, Block) else _element_signature(child)
        slot = "" if signature in _PROSE_TAGS else signature
        if slot or slots[-1:] != [""]:
            slots.append(slot)
        child_slots.append((child, len(slots), signature))
    style = _hash(f"{context.node} {slots}")

    contexts, node_ids = [], {}
    for child, slot_number, signature in child_slots:
        features = (
            context[4:]
            if isinstance(child, Block)
            else cues.standing(child, signature, context)
        )
        if (node_key := (slot_number, signature, features)) not in node_ids:
            node_ids[node_key] = _hash(f"{style} {node_key}")
        contexts.append(
            _ElementContext(child, node_ids[node_key], context.node, style, *features)
        )
    return contexts


class _Cues:
    """Classify a page's elements as boilerplate or main content using markup heuristics."""

    def __init__(self, root: Element):
        elements, parents = [root], [0]
        for index, element in enumerate(elements):
            children = [
                child for child in element.children if isinstance(child, Element)
            ]
            elements += children
            parents += [index] * len(children)
        n_chars = [
            sum(len(child.text) for child in e.children if isinstance(child, Block))
            for e in elements
        ]
        has_title = [e.tag == "h1" for e in elements]
        has_main = list(map(_is_main, elements))
        for index in range(len(elements) - 1, 0, -1):
            n_chars[parents[index]] += n_chars[index]
            has_title[parents[index]] |= has_title[index]
            has_main[parents[index]] |= has_main[index]

        self.furniture: set[int] = set()
        excluded, n_content_chars, candidates = [False] * len(elements), n_chars[0], []
        for index, element in enumerate(elements):
            # A form or "sidebar layout" that wraps the whole page is not boilerplate.
            wraps_page = has_main[index] or (
                has_title[index] and 2 * n_chars[index] > n_chars[0]
            )
            if excluded[parents[index]]:
                excluded[index] = True
            elif _looks_like_boilerplate(element) and not (
                wraps_page and element.tag != "header"
            ):
                excluded[index] = True
                self.furniture.add(id(element))
                n_content_chars -= n_chars[index]
            elif element.tag == "article" or _is_main(element):
                candidates.append(index)

        # Short untitled articles are teasers. Without article markup, use the title's parent if it holds most text.
        articles = [i for i in candidates if elements[i].tag == "article"]
        title_parents = {
            parents[i]
            for i, element in enumerate(elements)
            if element.tag == "h1" and not excluded[i]
        }
        main = (
            [i for i in articles if has_title[i]]
            or [i for i in articles if 3 * n_chars[i] >= n_content_chars]
            or [i for i in candidates if _is_main(elements[i])]
            or [
                i
                for i in title_parents
                if i and elements[i].tag != "body" and 2 * n_chars[i] > n_content_chars
            ]
        )
        self.main = {id(elements[i]) for i in main}
        self.title_is_outside = not any(has_title[i] for i in main)

    def standing(
        self, element: Element, signature: str, parent: _ElementContext
    ) -> tuple[float, bool, bool]:
        """Return an element's ``weight``, ``in_main`` and ``is_body_text`` features."""
        if id(element) in self.main or (
            element.tag == "h1" and self._can_hold_title(parent)
        ):
            return 1.0, True, True
        if id(element) in self.furniture:
            return 0.0, parent.in_main, False
        if element.tag == "h1" and parent.weight and self.title_is_outside:
            return 1.0, False, False
        return (
            parent.weight,
            parent.in_main,
            parent.is_body_text and signature == element.tag and signature != "div",
        )

    def _can_hold_title(self, context: _ElementContext) -> bool:
        """Return whether the element is an article header, which is boilerplate except for its title."""
        words = _name_words(context.element)
        is_header = context.element.tag == "header" or "header" in words
        return is_header and (
            context.in_main or (self.title_is_outside and bool(words & _ARTICLE_WORDS))
        )


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _looks_like_boilerplate(element: Element) -> bool:
    if element.tag in _BOILERPLATE_TAGS:
        return True
    attributes = element.attributes
    if not attributes or element.tag == "body":
        return False
    has_keyword = bool(_name_words(element) & _BOILERPLATE_WORDS)
    return (
        has_keyword
        or attributes.get("role") in _BOILERPLATE_ROLES
        or is_hidden(attributes)
    )


def _name_words(element: Element) -> set[str]:
    names = [
        *element.attributes.get("class", "").split(),
        element.attributes.get("id", ""),
    ]
    return {
        word.lower()
        for name in names
        if not _MODIFIER_CLASS.search(name)
        for word in _NAME_WORD.findall(name)
    }


def _element_signature(element: Element) -> str:
    """Build a signature from the tag, id and classes, stripping numbers that vary between pages."""
    if not element.attributes or element.tag == "body":
        return element.tag
    names = [
        *element.attributes.get("id", "").split(),
        *sorted(element.attributes.get("class", "").split()),
    ]
    return ".".join([element.tag, *(_NUMBER.sub("", name) for name in names)])


def _hash(text: str) -> int:
    return int.from_bytes(
        blake2b(text.encode(), digest_size=8).digest(), "little", signed=True
    )
