"""Parse an HTML page, score its containers as article candidates, and extract their text and paths.

The parser tolerates malformed or deeply nested markup and runs in linear time.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from itertools import groupby
from typing import NamedTuple

from xxhash import xxh64_hexdigest

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.S,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMBER = re.compile(r"\d+")
_SERIAL_NUMBER = re.compile(r"\d{3,}")
# Used to truncate numeric character references. Eight digits already exceed the Unicode range,
# and Python raises an error when parsing an integer with thousands of digits.
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# HTML tags grouped by behaviour.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_CONTAINER_TAGS = set("article body center div main section td".split())
_LIST_TAGS = set("dl ol table ul".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_WIDGET_TAGS = set("audio button canvas label object select svg template video".split())
_SCOPE_TAGS = (
    _CONTAINER_TAGS - {"td"} | _LIST_TAGS | _BOILERPLATE_TAGS | {"blockquote", "figure"}
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_LINE_BREAK_TAGS = "address br caption dd details dt fieldset figcaption hr li p pre summary td th tr".split()
_BLOCK_TAGS = {*_SCOPE_TAGS, *_HEADING_TAGS, *_LINE_BREAK_TAGS}
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr",),
}

# Keywords in classes, ids and roles that indicate article content or boilerplate.
_POST_WORDS = {"article", "entry", "post", "story"}
_CONTENT_WORDS = _POST_WORDS | {"body", "content", "main", "text"}
_ADVERT_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsored".split()
)
_COMMENT_WORDS = set("comment comments disqus replies reply".split())
# These indicate boilerplate only when used alone: "related", but not "related-work".
_AMBIGUOUS_WORDS = set(
    "alert discussion foot notice recommended related search share sharing side social".split()
)
_BOILERPLATE_WORDS = set("""
    aside banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright
    dialog footer gdpr header login masthead menu modal nav navbar navigation newsletter pager
    pagination popup promo sidebar signup sponsor subscribe toolbar topbar widget
    """.split())
_NOISE_WORDS = _ADVERT_WORDS | _COMMENT_WORDS | _AMBIGUOUS_WORDS | _BOILERPLATE_WORDS
# Keywords that describe an element's position or structure rather than its content.
_WRAPPER_WORDS = {"container", "content", "layout", "wrap", "wrapper"}
_NEUTRAL_WORDS = {*_CONTENT_WORDS, *_WRAPPER_WORDS} | set("""
    area articles bar block bottom box button buttons col column form global icons inner item items
    left link links list module outer page panel posts primary right secondary section site slot
    stories thread title tools top unit
    """.split())
# Prefixes of state classes, such as "has-sidebar".
_STATE_WORDS = {"category", "has", "no", "tag", "topic", "with", "without"}

# Number of trailing steps kept verbatim in a path. Earlier steps are replaced by a hash.
_MAX_EXPLICIT_PATH_STEPS = 6
# The score decays with each enclosing container, which favours the innermost one.
_SCORE_DECAY = 0.6
_PART_SCORE_DECAY = 0.98
_CONTENT_BONUS = 1.5
_HEADLINE_BONUS = 2.6
# Minimum share of the page's prose for the headline's container to count as more than a title block.
_BODY_SHARE = 0.2


class BoilerplateLevel(IntEnum):
    """Confidence that an element is boilerplate, based on its class, id, role or position."""

    NONE = 0
    # Noise only if its link density is high.
    SLIGHT = 1
    # Noise unless it contains most of the page's prose or matches one of the host's preferred paths.
    STRONG = 2
    # Noise unless it wraps the page's main content.
    SURE = 3


class ElementPaths(NamedTuple):
    """The DOM path to an element at two levels of normalisation.

    Attributes:
        general: tags and first classes, with every number replaced by a placeholder.
        detailed: also keeps additional classes and short numbers, to distinguish "col-8" from "col-4".
    """

    general: str
    detailed: str


@dataclass(eq=False)
class Element:
    """A DOM element with statistics aggregated over its subtree.

    Attributes:
        name: the first class, falling back to the id.
        variants: the remaining classes, excluding state classes.
        scope: the index of the nearest element that an unmatched end tag cannot implicitly close.
        is_furniture: whether the element is hidden or has a boilerplate or widget tag.
        prose: the number of characters outside links and noise.
        near_prose: ``prose``, discounted by depth.
        holds_article: whether a descendant container has both the headline and body text.
    """

    index: int
    tag: str
    name: str = ""
    variants: str = ""
    parent: Element | None = None
    scope: int = 0
    is_story: bool = False
    in_post: bool = False
    in_article: bool = False
    doubt: BoilerplateLevel = BoilerplateLevel.NONE
    is_comment: bool = False
    is_furniture: bool = False
    is_noise: bool = False
    in_link: bool = False
    has_headline: bool = False
    has_story: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    prose: int = 0
    near_prose: float = 0.0
    headline_prose: int = 0
    holds_article: bool = False
    path_hashes: ElementPaths | None = None

    def is_candidate(self) -> bool:
        """Return whether this can be the main container. Descendants of an ``<article>`` cannot."""
        return self.tag in _CONTAINER_TAGS and not self.is_noise and not self.in_article

    def score(self) -> float:
        return (
            self.near_prose
            * (_CONTENT_BONUS if self.is_story else 1)
            * (_HEADLINE_BONUS if self.has_headline and not self.holds_article else 1)
        )

    def paths(self) -> ElementPaths:
        steps, element = [], self
        while element and len(steps) < _MAX_EXPLICIT_PATH_STEPS:
            steps.append(element._step())
            element = element.parent
        if element:
            steps.append(element._hashed_paths())
        return ElementPaths(*map(">".join, zip(*reversed(steps))))

    def _step(self) -> ElementPaths:
        if not self.name:
            return ElementPaths(self.tag, self.tag)
        return ElementPaths(
            _NUMBER.sub("#", f"{self.tag}.{self.name}"),
            _SERIAL_NUMBER.sub("#", f"{self.tag}[{self.name}{self.variants}]"),
        )

    def _hashed_paths(self) -> ElementPaths:
        unhashed, element = [], self
        while element and not element.path_hashes:
            unhashed.append(element)
            element = element.parent
        hashes = element.path_hashes if element else ElementPaths("", "")
        for element in reversed(unhashed):
            hash_inputs = (
                f"{parent_hash}>{step}".encode()
                for parent_hash, step in zip(hashes, element._step())
            )
            hashes = element.path_hashes = ElementPaths(
                *map(xxh64_hexdigest, hash_inputs)
            )
        return hashes


class _TextRun(NamedTuple):
    """Text between two tags."""

    block: int
    element: Element
    text: str


class Page:
    """A parsed HTML page. The host's ``preferred_paths`` override boilerplate levels below ``SURE``."""

    def __init__(self, html: str, preferred_paths: Sequence[str] = ()) -> None:
        self._elements = [Element(0, "body")]
        self._runs: list[_TextRun] = []
        self._current = self._elements[0]
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._block = 0
        self._parse(html)
        self._trust(set(preferred_paths))
        self._weigh_doubts()
        self._find_noise()
        self._add_up_prose()
        self._find_headlined_article()

    def container(self, paths: Sequence[str] = ()) -> Element | None:
        """Return the top-scoring non-empty container, trying ``paths`` in order, then the whole page.

        A named but empty container at those paths means that the article is missing. In that case,
        the fallback is limited to containers that are marked as content or contain the headline.
        """
        ranked = sorted(
            filter(Element.is_candidate, self._elements), key=lambda el: -el.score()
        )
        by_path = (
            {path: el for el in reversed(ranked) for path in el.paths()}
            if paths
            else {}
        )
        # Ignore a general path if its detailed form has already matched.
        matches: dict[str, Element] = {}
        for element in filter(None, map(by_path.get, paths)):
            matches.setdefault(element.paths().general, element)
        if any(el.name or el.is_story for el in matches.values()):
            ranked = [el for el in ranked if el.is_story or el.has_headline]
        return next((el for el in (*matches.values(), *ranked) if el.prose), None)

    def text(self, container: Element | None) -> str:
        """Return a container's text without noise, one line per block, with whitespace collapsed."""
        included = {container}
        for element in self._elements[1:]:
            if element.parent in included and not element.is_noise:
                included.add(element)
        runs = (run for run in self._runs if run.element in included)
        by_block = groupby(runs, lambda run: run.block)
        blocks = ("".join(run.text for run in block) for _, block in by_block)
        return "\n".join(" ".join(words) for words in map(str.split, blocks) if words)

    def _parse(self, html: str) -> None:
        position = 0
        while match := _MARKUP.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            is_end_tag, tag, raw_attributes = match.groups()
            tag = tag and tag.lower()
            if not tag or tag in ("html", "head", "body"):
                continue
            if tag in _BLOCK_TAGS:
                self._block += 1
            if is_end_tag:
                self._close(tag, across_scopes=tag in _SCOPE_TAGS)
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            elif tag not in _VOID_TAGS and (
                tag in _BLOCK_TAGS or tag == "a" or raw_attributes[-1:] != "/"
            ):
                self._start(tag, raw_attributes)
        self._add_text(html[position:])

    def _add_text(self, raw_text: str) -> None:
        if raw_text:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", raw_text))
            self._runs.append(_TextRun(self._block, self._current, text))
            num_chars = len(text.strip())
            self._current.chars += num_chars
            self._current.link_chars += num_chars * self._current.in_link
            self._current.prose += num_chars * (not self._current.in_link)

    def _start(self, tag: str, raw_attributes: str) -> None:
        for implied_end_tag in ("p",) * (tag in _BLOCK_TAGS) + _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close(implied_end_tag, across_scopes=False)
        parent, index = self._current, len(self._elements)
        name, variants, parsed_names, is_hidden = _parse_attributes(tag, raw_attributes)
        # Inside code blocks, classes such as "comment" are only used for syntax highlighting.
        if self._open["pre"] or self._open["code"]:
            parsed_names = []
        words = set().union(*(name_words for name_words, _ in parsed_names))
        is_post = tag in ("article", "main") or any(
            name_words <= _POST_WORDS for name_words, _ in parsed_names
        )
        in_post = parent.in_post or is_post or bool(words & _POST_WORDS)
        in_article = parent.in_article or parent.tag == "article"
        level = max(
            (
                _classify_boilerplate(tag, *parsed, is_post, in_post)
                for parsed in parsed_names
            ),
            default=BoilerplateLevel.NONE,
        )
        # By HTML convention, a nested <article> is a user comment.
        is_nested_article = (
            tag == "article" and in_article and not words & _CONTENT_WORDS
        )
        level = max(level, BoilerplateLevel.STRONG) if is_nested_article else level
        is_boilerplate_tag = (tag in _BOILERPLATE_TAGS or tag in _WIDGET_TAGS) and not (
            in_post and tag == "header"
        )
        is_content = tag in ("article", "main") or bool(words & _CONTENT_WORDS)
        self._current = Element(
            index,
            tag,
            name,
            variants,
            parent,
            scope=index if tag in _SCOPE_TAGS else parent.scope,
            is_story=is_content
            and not is_boilerplate_tag
            and level < BoilerplateLevel.STRONG,
            in_post=in_post,
            in_article=in_article,
            doubt=level,
            is_comment=is_nested_article or bool(words & _COMMENT_WORDS),
            is_furniture=is_boilerplate_tag or is_hidden,
            in_link=parent.in_link or tag == "a" and "href" in raw_attributes.lower(),
            has_headline=tag == "h1",
            links=int(tag == "a"),
        )
        self._elements.append(self._current)
        self._open[tag].append(self._current)

    def _close(self, tag: str, across_scopes: bool) -> None:
        if self._open[tag] and (
            across_scopes or self._open[tag][-1].index > self._current.scope
        ):
            parent = self._open[tag][-1].parent
            while self._current is not parent:
                self._current = self._open[self._current.tag].pop().parent

    def _trust(self, paths: set[str]) -> None:
        """Reset the boilerplate level of flagged containers at ``paths`` and their flagged ancestors.

        Does nothing if an unflagged container already matches one of the paths.
        """
        flagged: set[Element] = set()
        for element in self._elements if paths else ():
            if element.doubt >= BoilerplateLevel.STRONG or element.parent in flagged:
                flagged.add(element)

        def matches_path(el: Element) -> bool:
            is_eligible = el.tag in _CONTAINER_TAGS and el.doubt < BoilerplateLevel.SURE
            return is_eligible and not paths.isdisjoint(el.paths())

        matches = list(filter(matches_path, flagged))
        if matches and not any(
            matches_path(el) for el in self._elements if el not in flagged
        ):
            for element in matches:
                while element in flagged:
                    flagged.remove(element)
                    element.doubt, element = BoilerplateLevel.NONE, element.parent

    def _weigh_doubts(self) -> None:
        """Downgrade ``STRONG`` elements that have far more prose than the unflagged part of the page.

        Comment sections often do, so they stay flagged if there is any other non-heading text.
        """
        if not any(
            element.doubt == BoilerplateLevel.STRONG for element in self._elements
        ):
            return
        unflagged_prose = {el: el.prose for el in self._elements}
        potential_prose = unflagged_prose.copy()
        for el in reversed(self._elements[1:]):
            if not (
                el.is_furniture
                or el.doubt == BoilerplateLevel.SURE
                or el.tag in _HEADING_TAGS
            ):
                potential_prose[el.parent] += potential_prose[el]
                unflagged_prose[el.parent] += unflagged_prose[el] * (
                    el.doubt < BoilerplateLevel.STRONG
                )
        reachable = {None}
        accepted_prose = unflagged_prose[self._elements[0]]
        for el in self._elements:
            if el.parent not in reachable or el.is_furniture:
                continue
            is_dominant = potential_prose[el] > 2 * accepted_prose and not (
                el.is_comment and accepted_prose
            )
            if el.doubt == BoilerplateLevel.STRONG and is_dominant:
                el.doubt, accepted_prose = (
                    BoilerplateLevel.SLIGHT,
                    accepted_prose + unflagged_prose[el],
                )
            if el.doubt < BoilerplateLevel.STRONG:
                reachable.add(el)

    def _find_noise(self) -> None:
        """Mark boilerplate and link lists as noise, except for wrappers around the main content."""
        page_chars = sum(element.chars for element in self._elements)
        for element in reversed(self._elements[1:]):
            max_level = (
                BoilerplateLevel.NONE
                if 3 * element.link_chars > element.chars
                else BoilerplateLevel.SLIGHT
            )
            element.is_noise = element.is_furniture or element.doubt > max_level
            is_menu = element.links >= 3 and element.link_chars > 0.8 * element.chars
            is_page_form = element.tag == "form" and element.has_headline
            if (element.has_story or is_page_form) and 2 * element.chars > page_chars:
                element.is_noise = False
            elif is_menu and element.tag in _SCOPE_TAGS and not element.has_headline:
                element.is_noise = True
            parent = element.parent
            parent.chars += element.chars
            if not element.is_noise:
                parent.link_chars += element.link_chars
                parent.links += element.links
                parent.has_headline |= element.has_headline
                is_main_content = (
                    element.tag == "main" or element.is_story and element.has_headline
                )
                parent.has_story |= element.has_story or is_main_content
        for element in self._elements[1:]:
            element.is_noise |= element.parent.is_noise

    def _add_up_prose(self) -> None:
        """Aggregate prose counts bottom-up, decaying ``near_prose`` at each container.

        Sections and sibling containers with the same classes are parts of one text, so they decay
        only slightly. The same applies to a container that only wraps another.
        """
        sibling_keys = {
            element: (element.parent, element.name, _NUMBER.sub("#", element.variants))
            for element in self._elements
            if element.name
        }
        sibling_counts = Counter(sibling_keys.values())
        max_child_prose: Counter[Element] = Counter()
        for element in self._elements:
            element.near_prose = element.prose = (
                0 if element.is_noise else element.prose
            )
        for element in reversed(self._elements[1:]):
            parent, decay = element.parent, 1.0
            if element.tag in _CONTAINER_TAGS:
                is_part = (
                    element.tag == "section"
                    or sibling_counts[sibling_keys.get(element)] > 1
                )
                is_wrapper = element.prose == max_child_prose[element]
                decay = _PART_SCORE_DECAY if is_part or is_wrapper else _SCORE_DECAY
                max_child_prose[parent] = max(max_child_prose[parent], element.prose)
            parent.prose += element.prose
            parent.near_prose += decay * element.near_prose

    def _find_headlined_article(self) -> None:
        """Set ``holds_article`` so the headline bonus stops at the first ancestor with body text."""
        min_body_prose = _BODY_SHARE * self._elements[0].prose
        for element in reversed(self._elements[1:]):
            headline_prose = (
                element.prose if element.tag == "h1" else element.headline_prose
            )
            has_headline_and_body = (
                element.has_headline
                and element.prose - headline_prose >= min_body_prose
            )
            is_article = (
                has_headline_and_body and element.is_candidate() and element.prose > 0
            )
            element.parent.headline_prose += headline_prose
            element.parent.holds_article |= is_article or element.holds_article


def _classify_boilerplate(
    tag: str, words: set[str], is_id: bool, is_post: bool, in_post: bool
) -> BoilerplateLevel:
    """Return the boilerplate level implied by one class, role or id, tokenized into ``words``."""
    noise_words = words & _NOISE_WORDS
    if in_post:
        noise_words.discard("header")
    if not noise_words:
        return BoilerplateLevel.NONE
    rest_is_neutral = words - _NOISE_WORDS <= _NEUTRAL_WORDS
    is_ambiguous = noise_words <= _AMBIGUOUS_WORDS
    if tag not in _BLOCK_TAGS:
        is_boilerplate_name = rest_is_neutral and not is_ambiguous
        return BoilerplateLevel.SURE if is_boilerplate_name else BoilerplateLevel.NONE
    if noise_words == {"sidebar"} and words & _WRAPPER_WORDS:
        return BoilerplateLevel.STRONG
    # A section's id is often a slug of its heading.
    if rest_is_neutral and not (is_id and is_ambiguous and tag == "section"):
        return BoilerplateLevel.SURE
    if is_post:
        return BoilerplateLevel.NONE
    return (
        BoilerplateLevel.SLIGHT
        if is_ambiguous or is_id and tag == "section"
        else BoilerplateLevel.STRONG
    )


def _parse_attributes(
    tag: str, raw_attributes: str
) -> tuple[str, str, list[tuple[set[str], bool]], bool]:
    """Parse an element's attributes into ``(name, variants, parsed_names, is_hidden)``.

    ``parsed_names`` holds a ``(words, is_id)`` pair for each class, id and role.
    """
    if not raw_attributes:
        return "", "", [], False
    attributes = {
        key.lower(): "".join(value)
        for key, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
    }
    # Ignore a heading's id, which is usually a slug of its text.
    name_keys = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    raw_names = [
        (key, name) for key in name_keys for name in attributes.get(key, "").split()
    ]
    parsed_names, variants = [], []
    for index, (key, name) in enumerate(raw_names):
        parts = [part.lower() for part in _NAME_PART.findall(name)]
        if parts and parts[0] not in _STATE_WORDS:
            parsed_names.append((set(parts), key == "id"))
            if index and key == "class":
                variants.append(f" {name.lower()}")
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDING_STYLE.search(attributes.get("style", "")))
    )
    return (
        raw_names[0][1].lower() if raw_names else "",
        "".join(variants),
        parsed_names,
        is_hidden,
    )
