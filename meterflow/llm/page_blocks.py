"""Parse a web page into text blocks annotated with features from the markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that start and end a block of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that have no end tag, and elements implicitly closed by the next start tag of the same type.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_OPTIONAL_END_TAGS = frozenset("a dd dt li option p td th tr".split())
# Elements whose content is not visible prose.
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements, ARIA roles, and words in class names and ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments cookie cookies disqus footer gdpr
    masthead nav navbar newsletter pagination popup promo sidebar signup sponsored subscribe toolbar widget
    anzeige kommentare werbung commentaires publicite comentarios publicidad""".split()
)
# Words that can indicate boilerplate, but just as often name an article's subject.
_AMBIGUOUS_NAMES = frozenset(
    "banner consent copyright menu modal navigation notice related replies reply share sharing social sponsor".split()
)
# Generic layout words, which do not weaken a boilerplate hint in the same name.
_LAYOUT_NAMES = frozenset(
    """area articles bar block bottom box button buttons container content icons inner item items left link links list
    main media page panel posts right section site slot stories text title tools top wrap wrapper""".split()
)
# Class names and ids are not hints on page-level and table elements, or inside code, where they mark up syntax.
_NAME_EXEMPT_TAGS = frozenset("body html main tbody tfoot th thead".split())
_CODE_TAGS = frozenset("code pre samp".split())
# Full class names and ids that indicate the main content, with separators removed.
_MAIN_NAMES = frozenset("content main maincontent pagecontent".split())
_ARTICLE_NAMES = frozenset(
    """article articlebody articlecontent articletext entry entrycontent post postbody postcontent story
    storybody""".split()
)

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as "has-sidebar" or "tag-cookies" describe an element's context or subject, not its purpose.
_DESCRIPTIVE_NAME = re.compile(
    r"(?:^|[-_])(?:has|with|no|tag|category)[-_]", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects very long integer strings. Eight digits without leading zeros already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True, slots=True)
class Block:
    text: str
    link_density: float
    # The innermost element containing the start of the text.
    element: Element
    # The depth of the lowest common ancestor of this block and the previous one.
    shared_depth: int

    @property
    def heading(self) -> str | None:
        return self.element.heading

    @property
    def container(self) -> Element:
        """The parent of the enclosing block-level element, shared with sibling paragraphs."""
        return self.element.container


@dataclass(slots=True, eq=False, repr=False)
class BoilerplateHint:
    """A form, or an element whose name suggests boilerplate. Its content may override the hint."""

    outer: BoilerplateHint | None
    # The name's remaining words, such as "work" in "related-work". If non-empty, the name may refer to a subject.
    subject: frozenset[str]
    is_everyday: bool


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """An HTML element with its own and inherited properties."""

    tag: str = ""
    parent: Element | None = None
    depth: int = 1
    # Hash of the tags and classes on the path from the root to this element.
    template: int = 0
    in_main: bool = False
    # The innermost article element. ``frame`` falls back to the outermost element with a name such as "post".
    article: Element | None = None
    frame: Element | None = None
    is_unseen: bool = False
    is_furniture: bool = False
    hint: BoilerplateHint | None = None
    hints: int = 0
    is_header: bool = False
    is_code: bool = False
    is_link: bool = False
    heading: str | None = None
    container: Element | None = None

    @property
    def is_page(self) -> bool:
        return self.tag in ("", "html", "body")

    def child(self, tag: str, attributes: dict[str, str]) -> Element:
        """Create a child element that inherits this element's properties."""
        names = f"{attributes.get('class', '')} {attributes.get('id', '')} {attributes.get('itemprop', '')}".split()
        relevant_names = (
            []
            if self.is_code
            else [name for name in names if not _DESCRIPTIVE_NAME.search(name)]
        )
        tokenized_names = [
            [word.lower() for word in _NAME_WORDS.findall(name)]
            for name in relevant_names
        ]
        full_names = {"".join(words) for words in tokenized_names}
        role = attributes.get("role", "").lower()
        tokenized_names = [] if tag in _NAME_EXEMPT_TAGS else tokenized_names
        is_main = "main" in (tag, role)
        is_article = "article" in (tag, role)
        in_main = self.in_main or is_main or bool(full_names & _MAIN_NAMES)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        is_header = tag == "header" or (
            tag not in ("td", "tr")
            and any("header" in words for words in tokenized_names)
        )
        # Ancestors of the main element are wrappers regardless of name, so it does not inherit their boilerplate flags.
        inherited = Element() if is_main else self
        hint = _find_strongest_hint(tag, tokenized_names, inherited.hint)
        child = Element(
            tag=tag,
            parent=self,
            depth=self.depth + 1,
            template=hash((self.template, tag, attributes.get("class"))),
            in_main=in_main,
            is_unseen=self.is_unseen or tag in _INVISIBLE_TAGS or is_hidden,
            is_furniture=inherited.is_furniture
            or tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES,
            hint=hint or inherited.hint,
            hints=inherited.hints + bool(hint),
            is_header=inherited.is_header or is_header,
            is_code=self.is_code or tag in _CODE_TAGS,
            is_link=self.is_link or (tag == "a" and "href" in attributes),
            heading=tag if tag in _HEADING_TAGS else self.heading,
            container=self if tag in _BLOCK_TAGS else self.container,
        )
        child.article = child if is_article else self.article
        child.frame = (
            child
            if is_article or (not self.frame and full_names & _ARTICLE_NAMES)
            else self.frame
        )
        child.is_furniture |= is_header and not in_main and not child.frame
        return child


def parse_page_blocks(html: str) -> list[Block]:
    """Return the page's visible text blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat a marked section as a comment, whereas some versions of the parser reject unknown ones.
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html).replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks


def _find_strongest_hint(
    tag: str, tokenized_names: list[list[str]], outer_hint: BoilerplateHint | None
) -> BoilerplateHint | None:
    """Return an element's strongest boilerplate hint. Names with a subject are ignored on inline tags except ``a``."""
    hints = [BoilerplateHint(outer_hint, frozenset(), False)] if tag == "form" else []
    for words in map(frozenset, tokenized_names):
        if words & _BOILERPLATE_NAMES or words & _AMBIGUOUS_NAMES:
            subject = words - _BOILERPLATE_NAMES - _AMBIGUOUS_NAMES - _LAYOUT_NAMES
            if tag in _BLOCK_TAGS or tag == "a" or not subject:
                hints.append(
                    BoilerplateHint(outer_hint, subject, not words & _BOILERPLATE_NAMES)
                )
    return min(
        hints, key=lambda hint: (bool(hint.subject), hint.is_everyday), default=None
    )


class _BlockParser(HTMLParser):
    """Tracks open elements. An end tag also closes any unclosed descendants; unmatched end tags are ignored."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = Element(container=Element())
        self._open_tags = Counter()
        self._pieces: list[tuple[str, Element]] = []
        self._shared_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _OPTIONAL_END_TAGS and self._open.tag == tag:
            self.handle_endtag(tag)
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._open = self._open.child(
                tag, {name: value or "" for name, value in attrs}
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag, self._open = self._open.tag, self._open.parent
            self._open_tags[closed_tag] -= 1
        if not self._pieces:
            self._shared_depth = min(self._shared_depth, self._open.depth)

    def handle_data(self, data: str) -> None:
        if not self._open.is_unseen and (self._pieces or data.strip()):
            self._pieces.append((data, self._open))

    def end_block(self) -> None:
        if not self._pieces:
            return
        # Strip inline boilerplate, such as a share button, from the surrounding prose.
        min_boilerplate_rank = min(
            (element.is_furniture, element.hints)
            for data, element in self._pieces
            if data.strip()
        )
        pieces = [
            piece
            for piece in self._pieces
            if (piece[1].is_furniture, piece[1].hints) <= min_boilerplate_rank
        ]
        text = " ".join("".join(data for data, _ in pieces).split())
        n_link_chars = sum(
            len(" ".join(data.split())) for data, element in pieces if element.is_link
        )
        first_element = next(element for data, element in pieces if data.strip())
        self.blocks.append(
            Block(text, n_link_chars / len(text), first_element, self._shared_depth)
        )
        self._pieces, self._shared_depth = [], self._open.depth
