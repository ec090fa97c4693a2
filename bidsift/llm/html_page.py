"""A lenient single-pass HTML parser that extracts a page's containers and text blocks."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from html import unescape

# Tags grouped by their role in a page.
CONTAINER_TAGS = frozenset("article div main section td".split())
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer menu object select svg template video".split()
)
ITEM_TAGS = frozenset("caption dd dt figcaption li td th".split())
LAYOUT_TAGS = frozenset("form header nav".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | PROSE_TAGS
    | frozenset(
        """address aside br caption center dd details dialog dl dt fieldset figcaption figure footer form header hgroup hr
    li menu nav ol summary table tbody tfoot th thead tr ul""".split()
    )
)
# Maps a start tag to the elements with optional end tags that it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLICITLY_CLOSED_BY["tr"] = ("td", "th", "tr")

# Keywords in classes, IDs and roles. Only comment keywords always exclude an element. Layout keywords can wrap whole
# pages and boilerplate keywords can name topics, so main content nested under those is still extracted.
COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies copyright dialog discussion gdpr modal newsletter notice pager pagination popup promo
    recommended related share sharing signup social sponsor sponsored subscribe""".split()
)
LAYOUT_WORDS = frozenset(
    "banner foot footer header masthead menu nav navbar navigation side sidebar widget".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
MAIN_WORDS = ARTICLE_WORDS | {"content", "main"}
# Modifier classes describe a state or topic rather than the element's role.
_MODIFIER_CLASS = re.compile(
    r"(?:category|has|is|no|tag|with|without)[-_].*|.*[-_](?:closed|enabled|free|open)"
)

PARENT_SHARE = 0.5
ARTICLE_BONUS = 2.5
DOUBT = 0.1
MENU_LINK_SHARE = 0.7
_KEPT, _IN_LAYOUT, _IN_FURNITURE, _DROPPED = range(4)

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d{4,}")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate to eight digits: that already exceeds the Unicode range, and Python rejects very long integer strings.
_NUMERIC_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True)
class TagInfo:
    """A parsed start tag: its path segment (``step``), article and main content flags, and boilerplate status.

    The ID of an article, section or paragraph is usually an anchor generated from its title. It therefore only affects
    ``standing_outside`` (the status outside articles), unless it just identifies a comment section.
    """

    step: str
    is_article: bool
    is_main: bool
    standing_inside: int
    standing_outside: int

    @classmethod
    def of(cls, tag: str, attribute_text: str) -> TagInfo:
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(attribute_text)
        }
        names = {
            key: [
                name
                for name in attributes.get(key, "").split()
                if not _MODIFIER_CLASS.fullmatch(name)
            ]
            for key in ("class", "id", "role", "itemprop")
        }
        id_words = _words(names["id"])
        words = _words([*names["class"], *names["role"], *names["itemprop"]])
        is_anchor = (
            tag in ("article", "section", *PROSE_TAGS)
            and not id_words <= COMMENT_WORDS | MAIN_WORDS | CONTAINER_TAGS
        )
        outside_status = _classify_element(
            tag, words if is_anchor and tag == "article" else words | id_words
        )
        # A header inside an article holds its title and lead paragraph, so don't treat it as layout.
        inside_status = _classify_element(
            tag.replace("header", "div"),
            (words if is_anchor else words | id_words) - {"header"},
        )
        if "hidden" in attributes or _INVISIBLE.search(attributes.get("style", "")):
            inside_status = outside_status = _DROPPED
        labels = {
            _SERIAL_NUMBER.sub("#", name)
            for name in names["class"] or names["id"] * (tag != "article")
        }
        words |= {tag, *id_words}
        step = ".".join([tag, *sorted(labels)])
        is_article = bool(words & ARTICLE_WORDS)
        return cls(
            step,
            is_article,
            bool(words & MAIN_WORDS),
            _IN_LAYOUT if "meta" in words else inside_status,
            outside_status,
        )


@dataclass(eq=False)
class Container:
    """A candidate element for the main content. Its ``path`` joins the ``step`` of each container from the root down.

    ``key`` is the CRC-32 of that path, and ``article`` is the nearest ancestor-or-self marked as an article.
    ``is_doubtful`` flags suspected boilerplate, which scores lower and is excluded from its ancestors' text and weight.
    """

    parent: Container | None
    step: str
    key: int
    is_doubtful: bool = False
    trust: float = 1.0
    article: Container | None = None
    weight: float = 0.0

    def child(self, tag_info: TagInfo, is_doubtful: bool) -> Container:
        key = path_key(f">{tag_info.step}", self.key)
        trust = DOUBT if is_doubtful else self.trust
        child = Container(self, tag_info.step, key, is_doubtful, trust)
        child.article = child if tag_info.is_article else self.article
        return child

    @property
    def path(self) -> str:
        return ">".join(
            container.step for container in reversed(self._lineage(past_doubts=True))
        )

    @property
    def score(self) -> float:
        return self.weight * self.trust * (ARTICLE_BONUS if self.article is self else 1)

    def lies_in(self, other: Container) -> bool:
        """Return whether this container's text is included in that of ``other``."""
        return other in self._lineage()

    def widened(self) -> Container:
        """Return the enclosing ``article`` element, which includes the title, or this container if there is none."""
        return next(
            (
                ancestor
                for ancestor in self._lineage()
                if ancestor.step.partition(".")[0] == "article"
            ),
            self,
        )

    def _lineage(self, past_doubts: bool = False) -> list[Container]:
        ancestors = [self]
        while ancestors[-1].parent and (past_doubts or not ancestors[-1].is_doubtful):
            ancestors.append(ancestors[-1].parent)
        return ancestors


def path_key(path: str, prefix_key: int = 0) -> int:
    return zlib.crc32(path.encode(), prefix_key)


class Page:
    """A parsed HTML page with boilerplate removed.

    A container's weight is the length of its own non-link text plus a fraction of its children's weights, so the
    innermost container holding most of the prose scores highest. ``tag_cache`` caches parsed start tags across pages.
    """

    def __init__(
        self, html: str, tag_cache: dict[tuple[str, str], TagInfo] | None = None
    ) -> None:
        self.containers = [Container(None, "body", path_key("body"))]
        self.blocks: list[tuple[Container, str]] = []
        self._kinds = {} if tag_cache is None else tag_cache
        # Stack of open elements: (tag, container, boilerplate status, nearest block tag).
        self._open = [("body", self.containers[0], _KEPT, "body")]
        self._n_open: dict[str, int] = defaultdict(int)
        self._texts: list[str] = []
        self._link_chars = 0

        parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for slash, tag, attribute_text, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attribute_text)
            if text:
                self._add_text(text)
        self._end_block()
        for container in reversed(self.containers[1:]):
            container.parent.weight += (
                0 if container.is_doubtful else PARENT_SHARE * container.weight
            )

    def best(self) -> Container | None:
        """Return the best container based on this page alone, or None if the page has no text."""
        best = max(self.containers, key=lambda container: container.score)
        return best.widened() if best.score > 0 else None

    def matching(self, path: str) -> list[Container]:
        """Return the containers at a path, or only the best if it ends in an ambiguous bare ``div`` or ``td``."""
        key = path_key(path)
        matches = [container for container in self.containers if container.key == key]
        if matches and matches[0].step in ("div", "td"):
            return [max(matches, key=lambda container: container.score)]
        return matches

    def text(self, containers: Sequence[Container]) -> str:
        """Return the text blocks of the given containers and their descendants, one per line."""
        included = set(containers)
        for container in self.containers:
            if container.parent in included and not container.is_doubtful:
                included.add(container)
        return "\n".join(
            text for container, text in self.blocks if container in included
        )

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while self._open[-1][3] in ("p", *_IMPLICITLY_CLOSED_BY.get(tag, ())):
                self._end(self._open[-1][3])
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or attribute_text.endswith(('"/', "'/", " /"))
        ):
            return
        tag_info = self._kinds.get((tag, attribute_text))
        if tag_info is None:
            tag_info = self._kinds[tag, attribute_text] = TagInfo.of(
                tag, attribute_text
            )
        _, container, status, block_tag = self._open[-1]
        tag_status = (
            tag_info.standing_inside if container.article else tag_info.standing_outside
        )
        is_doubtful = False
        if (
            tag in CONTAINER_TAGS
            and tag_info.is_main
            and not container.article
            and max(status, tag_status) < _DROPPED
        ):
            # Only <article> and <main> tags can override their own class or a boilerplate ancestor.
            is_doubtful = tag in ("article", "main") and (
                tag_status != _KEPT or status == _IN_FURNITURE
            )
            if is_doubtful or (tag_status, status) == (_KEPT, _IN_LAYOUT):
                status = tag_status = _KEPT
        status = max(status, tag_status)
        if tag in CONTAINER_TAGS and status == _KEPT:
            container = container.child(tag_info, is_doubtful)
            self.containers.append(container)
        self._open.append(
            (tag, container, status, tag if tag in BLOCK_TAGS else block_tag)
        )
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        """Close an element and any unclosed descendants. An unmatched end tag closes no element."""
        if tag in BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            if self._open[-1][0] in BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop()[0]
            self._n_open[closed_tag] -= 1

    def _add_text(self, text: str) -> None:
        if self._open[-1][2] == _KEPT:
            text = (
                unescape(_NUMERIC_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            )
            self._texts.append(text)
            if self._n_open["a"]:
                self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._texts:
            _, container, _, block_tag = self._open[-1]
            text = " ".join("".join(self._texts).split())
            ignore_link_density = block_tag in PROSE_TAGS or (
                block_tag in ITEM_TAGS and container.article
            )
            if text and (
                ignore_link_density or self._link_chars < MENU_LINK_SHARE * len(text)
            ):
                self.blocks.append((container, text))
                container.weight += max(len(text) - self._link_chars, 1)
            self._texts, self._link_chars = [], 0


def _words(names: Sequence[str]) -> set[str]:
    return {word.lower() for name in names for word in _NAME_WORD.findall(name)}


def _classify_element(tag: str, words: set[str]) -> int:
    if tag in BOILERPLATE_TAGS or words & COMMENT_WORDS:
        return _DROPPED
    if words & BOILERPLATE_WORDS:
        return _IN_FURNITURE
    return _IN_LAYOUT if tag in LAYOUT_TAGS or words & LAYOUT_WORDS else _KEPT
