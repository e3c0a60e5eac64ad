"""Main text extraction from web pages by two-pass, rule-based block classification (after Pomikálek 2011).

The first pass classifies each block using only its length, link density and stop-word density. It labels the clear
cases and leaves the rest unresolved. The article is then the element that connects a title to the most prose, minus
its boilerplate. The second pass labels each unresolved block in the article from its nearest resolved neighbours.

Semantic markup is optional and can be misleading. A name that suggests boilerplate is therefore only a hint, which
the element's content can override, and an article element is used only if the title and prose support it.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from enum import Enum

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from meterflow.llm.documents import text_or_empty
from meterflow.llm.page_blocks import Block, BoilerplateHint, parse_page_blocks

# The most common function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about an and are as at be been but by can for from had has have he i if in is it its not of on or she that
    the their there they this to was we were which will with would you
    aber als am an auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im in ist mit nach
    nicht oder sich sie sind und von war wie wird zu
    à au aux avec ce dans de des du elle en est et il je la le les mais ne nous on ou par pas plus pour que qui se
    son sont sur un une
    al como con de del el en es esta la las lo los más no o para pero por que se su sus un una y""".split()
)
# Block length thresholds, in characters.
SHORT, LONG = 70, 200
LOW_STOP_DENSITY, HIGH_STOP_DENSITY = 0.1, 0.2
LOW_LINK_DENSITY, HIGH_LINK_DENSITY = 0.3, 0.7

_PUNCTUATION = ".,;:!?\"'()«»“”‘’¿¡"
# Non-Latin letters and East Asian characters. One East Asian character is equivalent to about three Latin letters.
_NOT_LATIN = re.compile("[Ͱ-᷿぀-힣]")
_WIDE = re.compile("[぀-힣]")
# Article scoring weights: non-prose relative to prose, and text in content markup relative to text outside it.
_OTHER_TEXT_WORTH, _MARKED_WORTH = 0.1, 1.5
# Full-match patterns for advert captions and comment section headings, in the same languages as STOP_WORDS.
_ADVERT_CAPTION = re.compile(
    r"advertisement|sponsored content|anzeige|werbung|publicité|publicidad",
    re.IGNORECASE,
)
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader )?comments|leave a (?:comment|reply)|(?:leser)?kommentare|commentaires"
    r"|laisser un commentaire|comentarios|deja un comentario)(?: \(\d+\)| ?:)?|1 comment",
    re.IGNORECASE,
)


class BlockLabel(Enum):
    CONTENT = "content"
    BOILERPLATE = "boilerplate"
    # Unresolved; kept if either resolved neighbour is content.
    LIKELY = "likely"
    # Unresolved; kept if the nearer resolved neighbour is content.
    AMBIGUOUS = "ambiguous"
    # Excluded by markup or text pattern, or outside the article.
    OUTSIDE = "outside"


_PROSE_LABELS = (BlockLabel.CONTENT, BlockLabel.LIKELY)
_TEXT_LABELS = (*_PROSE_LABELS, BlockLabel.AMBIGUOUS)


def extract_main_text(
    pages: DataFrame, stop_words: frozenset[str] = STOP_WORDS
) -> DataFrame:
    """Extract the main text from each row's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    The text has one block per line, and is empty if the page is null, empty or all boilerplate. Malformed HTML is
    parsed leniently and never raises. Ids and URLs may be null or duplicated, other columns are ignored, and empty
    input returns no rows. Pages are processed independently, so there is no shuffle.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(html.as_py(), stop_words) for html in html_batch],
            pa.string(),
        )

    extracted = pages.select(
        "page_id", "url", extract(text_or_empty("html")).alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def html_to_main_text(html: str, stop_words: frozenset[str] = STOP_WORDS) -> str:
    blocks = parse_page_blocks(html)
    labels = _classify_blocks(blocks, stop_words)
    for index in {
        *_find_boilerplate_by_markup(blocks, labels),
        *_find_boilerplate_by_text(blocks),
    }:
        labels[index] = BlockLabel.OUTSIDE
    article_indices = _ArticleLocator(blocks, labels).article()
    content_mask = _resolve_labels(
        blocks,
        [
            label if index in article_indices else BlockLabel.OUTSIDE
            for index, label in enumerate(labels)
        ],
    )
    return "\n".join(
        block.text
        for block, is_content in zip(blocks, content_mask, strict=True)
        if is_content
    )


def _classify_blocks(
    blocks: Sequence[Block], stop_words: frozenset[str]
) -> list[BlockLabel]:
    """Assign first-pass labels. Languages without known stop words are classified by length and link density only."""
    lengths = [
        len(block.text) + 2 * _count_non_ascii_letters(_WIDE, block.text)
        for block in blocks
    ]
    words = [
        block.text.lower().split() if length >= SHORT else []
        for block, length in zip(blocks, lengths)
    ]
    stop_word_counts = [
        sum([word.strip(_PUNCTUATION) in stop_words for word in block_words])
        for block_words in words
    ]
    is_known_language = sum(stop_word_counts) >= LOW_STOP_DENSITY / 2 * sum(
        map(len, words)
    )

    def classify_block(
        block: Block, length: int, n_words: int, n_stop_words: int
    ) -> BlockLabel:
        if block.link_density > HIGH_LINK_DENSITY:
            return BlockLabel.BOILERPLATE
        if length < SHORT or block.link_density > LOW_LINK_DENSITY:
            return BlockLabel.AMBIGUOUS
        has_stop_words = is_known_language and 2 * _count_non_ascii_letters(
            _NOT_LATIN, block.text
        ) < len(block.text)
        stop_density = n_stop_words / n_words if has_stop_words else HIGH_STOP_DENSITY
        if stop_density < LOW_STOP_DENSITY:
            return BlockLabel.AMBIGUOUS
        return (
            BlockLabel.CONTENT
            if length >= LONG and stop_density >= HIGH_STOP_DENSITY
            else BlockLabel.LIKELY
        )

    return list(map(classify_block, blocks, lengths, map(len, words), stop_word_counts))


def _count_non_ascii_letters(pattern: re.Pattern, text: str) -> int:
    return 0 if text.isascii() else len(pattern.findall(text))


def _find_boilerplate_by_markup(
    blocks: Sequence[Block], labels: Sequence[BlockLabel]
) -> list[int]:
    """Return the indices of blocks in boilerplate elements or under hints that their content does not override."""
    boilerplate_indices = []
    indices_by_hint = defaultdict(list)
    for index, block in enumerate(blocks):
        # Within an article's header, only headings count as article text.
        is_boilerplate = block.element.is_furniture or (
            block.element.is_header and not block.heading
        )
        (
            boilerplate_indices
            if is_boilerplate
            else indices_by_hint[block.element.hint]
        ).append(index)
    blocks_by_hint = {
        hint: [(blocks[index], labels[index]) for index in indices]
        for hint, indices in indices_by_hint.items()
    }
    hint_applies = {None: False, _find_article_wrapper(blocks_by_hint): False}
    for innermost, indices in indices_by_hint.items():
        unresolved_hints, hint = [], innermost
        while hint not in hint_applies:
            unresolved_hints.append(hint)
            hint = hint.outer
        for hint in reversed(unresolved_hints):
            hint_applies[hint] = hint_applies[hint.outer] or not _is_topic_hint(
                hint, blocks_by_hint.get(hint, blocks_by_hint[innermost])
            )
        boilerplate_indices += indices if hint_applies[innermost] else []
    return boilerplate_indices


def _find_article_wrapper(
    blocks_by_hint: dict[BoilerplateHint | None, list[tuple[Block, BlockLabel]]],
) -> BoilerplateHint | None:
    """Return the hint, if any, whose element (e.g. a form or "sidebar-layout") actually wraps the article.

    It must contain a title and more text than lies outside all hints, and no titled text may lie outside all hints.
    """
    text_blocks = {
        hint: [block for block, label in labelled_blocks if label in _TEXT_LABELS]
        for hint, labelled_blocks in {None: [], **blocks_by_hint}.items()
    }
    titled_hints = [
        hint
        for hint, labelled_blocks in blocks_by_hint.items()
        if any(block.heading == "h1" for block, _ in labelled_blocks)
    ]
    if None in titled_hints and any(
        len(block.text) >= SHORT for block in text_blocks[None]
    ):
        return None
    if any(
        block.element.frame and len(block.text) >= LONG for block in text_blocks[None]
    ):
        return None
    return max(
        [None, *titled_hints],
        key=lambda hint: sum(len(block.text) for block in text_blocks[hint]),
    )


def _is_topic_hint(
    hint: BoilerplateHint, labelled_blocks: Sequence[tuple[Block, BlockLabel]]
) -> bool:
    """Return whether a name like "related-work" or "cookie-recipes" describes a heading or a section of prose."""
    (first_block, _), labels = labelled_blocks[0], [
        label for _, label in labelled_blocks
    ]
    is_text = BlockLabel.BOILERPLATE not in labels or BlockLabel.CONTENT in labels
    matches_heading = bool(first_block.heading) and hint.subject <= set(
        re.findall(r"[a-z]+", first_block.text.lower())
    )
    is_prose = BlockLabel.CONTENT in labels or (
        len(labelled_blocks) == 1 and bool(first_block.heading)
    )
    return (
        bool(hint.subject)
        and is_text
        and (matches_heading or (hint.is_everyday and is_prose))
    )


def _find_boilerplate_by_text(blocks: Sequence[Block]) -> Iterator[int]:
    """Yield the indices of advert captions and of blocks in a comment section, headed by e.g. "12 comments".

    A comment section ends with its heading's container, or at the next heading of equal or higher rank.
    """
    comments_heading = None
    for index, block in enumerate(blocks):
        if comments_heading and (
            block.shared_depth < comments_heading.container.depth
            or "h1" <= (block.heading or "") <= comments_heading.heading
        ):
            comments_heading = None
        if (
            not comments_heading
            and block.heading not in (None, "h1")
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            comments_heading = block
        if comments_heading or (
            not block.heading and _ADVERT_CAPTION.fullmatch(block.text)
        ):
            yield index


class _ArticleLocator:
    """Locates the article among classified blocks, since surrounding notices and comments also look like prose."""

    def __init__(self, blocks: Sequence[Block], labels: Sequence[BlockLabel]):
        self._blocks, self._labels = blocks, labels
        text_blocks = [
            (index, block)
            for index, block in enumerate(blocks)
            if labels[index] in _TEXT_LABELS
        ]
        self._titles = [index for index, block in text_blocks if block.heading == "h1"]
        self._worth = {
            index: _worth(block, labels[index])
            for index, block in text_blocks
            if not block.heading
        }

    def article(self) -> set[int]:
        """Return the block indices from the title to the end of the body, excluding other articles in that range."""
        titles = self._main_titles()
        candidates = self._text_under(titles) if titles else list(self._worth)
        body = self._richest(candidates)
        if not body:
            return set(titles)
        element = self._blocks[body[0]].element
        if not (
            titles
            or element.frame
            or element.in_main
            or any(self._labels[i] in _PROSE_LABELS for i in body)
        ):
            return set()
        start, end = self._extent(titles, candidates, body)
        allowed_articles = {
            None,
            element.article,
            *(self._blocks[title].element.article for title in titles),
        }

        def is_article_block(block: Block) -> bool:
            is_in_body = element.frame or (
                block.container is element.container and not block.container.is_page
            )
            return block.element.article in allowed_articles and (
                bool(is_in_body) or not _is_copyright_line(block)
            )

        return {
            index
            for index in range(start, end)
            if is_article_block(self._blocks[index])
        }

    def _main_titles(self) -> list[int]:
        """Return the title followed by the most prose, plus titles with prose that share its template and article."""
        title_scores, titles_with_prose, title = (
            Counter(dict.fromkeys(self._titles, 0)),
            set(),
            None,
        )
        for index in sorted([*self._titles, *self._worth]):
            if index in title_scores:
                title = index
            elif title is not None:
                title_scores[title] += self._worth[index]
                if self._labels[index] in _PROSE_LABELS:
                    titles_with_prose.add(title)
        if not title_scores:
            return []
        best_title = max(title_scores, key=title_scores.get)

        def get_context(title: int) -> tuple:
            return (
                self._blocks[title].container.template,
                self._blocks[title].element.article,
            )

        return sorted(
            {
                best_title,
                *(
                    title
                    for title in titles_with_prose
                    if get_context(title) == get_context(best_title)
                ),
            }
        )

    def _text_under(self, titles: Sequence[int]) -> list[int]:
        """Return text block indices in the titles' nearest ancestor with text, or those after it if it is only a lead."""
        blocks = self._blocks
        title_element = self._blocks[titles[0]].element
        after_title = [index for index in self._worth if index > titles[0]]
        same_article = [
            index
            for index in after_title
            if blocks[index].element.article is title_element.article
        ]
        anchor = next(
            (
                index
                for index in same_article
                if index > titles[-1] and self._worth[index]
            ),
            None,
        )
        if anchor is None:
            return after_title
        _, end = self._span(
            titles[0],
            min(block.shared_depth for block in blocks[titles[0] + 1 : anchor + 1]),
        )
        title_section = [index for index in same_article if index < end]
        limit = (
            self._span(titles[0], title_element.article.depth)[1]
            if title_element.article
            else len(blocks)
        )
        remaining = sorted(
            {index for index in after_title if index < limit}.difference(title_section)
        )
        body = self._richest(remaining)
        n_paragraphs = sum(len(blocks[index].text) >= SHORT for index in title_section)
        is_lead = n_paragraphs == 0 or (
            n_paragraphs == 1 < len(body) and not title_element.article
        )
        return (
            remaining
            if is_lead
            and self._total(body)
            > 2 * sum(len(blocks[index].text) for index in title_section)
            else title_section
        )

    def _richest(self, indices: Iterable[int]) -> list[int]:
        """Group the block indices by container and return the group with the highest content score."""
        by_container = defaultdict(list)
        for index in indices:
            by_container[self._blocks[index].container].append(index)
        return max(by_container.values(), key=self._total, default=[])

    def _total(self, indices: Iterable[int]) -> float:
        return sum(self._worth[index] for index in indices)

    def _extent(
        self, titles: Sequence[int], candidates: Sequence[int], body: Sequence[int]
    ) -> tuple[int, int]:
        """Return the article's block range. Without article markup, containers like the body's count as sections."""
        blocks = self._blocks
        element = self._blocks[body[0]].element
        if element.frame:
            start, end = self._span(body[0], element.frame.depth)
            # The title often directly precedes the article element. If a menu separates them, it is the site title.
            is_article_title = (
                titles and BlockLabel.BOILERPLATE not in self._labels[titles[0] : start]
            )
            return min(start, titles[0]) if is_article_title else start, end
        templates = {blocks[index].container.template for index in (body[0], *titles)}
        prose = [
            index
            for index in candidates
            if self._labels[index] in _PROSE_LABELS and self._worth[index]
        ]
        sections = [
            i
            for i in prose
            if blocks[i].container.template in templates or blocks[i].element.in_main
        ]
        start = min([*body, *sections])
        last = max([*body, *sections])
        end = self._span(last, blocks[last].container.depth)[1]
        return (
            titles[0] if titles else self._span(start, blocks[start].container.depth)[0]
        ), end

    def _span(self, index: int, depth: int) -> tuple[int, int]:
        """Return the half-open block range covered by the given block's ancestor at ``depth``."""
        start, end = index, index + 1
        while start and self._blocks[start].shared_depth >= depth:
            start -= 1
        while end < len(self._blocks) and self._blocks[end].shared_depth >= depth:
            end += 1
        return start, end


def _worth(block: Block, label: BlockLabel) -> float:
    """Score how strongly a block indicates that its container is the article body."""
    if _is_copyright_line(block) and not block.element.frame:
        return 0
    score = len(block.text) * (1 if label in _PROSE_LABELS else _OTHER_TEXT_WORTH)
    return (
        score * _MARKED_WORTH if block.element.frame or block.element.in_main else score
    )


def _is_copyright_line(block: Block) -> bool:
    return block.text.startswith("©") or ("©" in block.text and len(block.text) < LONG)


def _resolve_labels(
    blocks: Sequence[Block], labels: Sequence[BlockLabel]
) -> Iterator[bool]:
    """Run the second pass, yielding whether each block is content.

    The nearer of two neighbours is the one with the deeper common ancestor, and ties resolve to content. Headings
    use the following neighbour. Only link lists inside the article count against a block: a neighbour that is
    missing or labelled ``OUTSIDE`` is treated as content.
    """
    if BlockLabel.CONTENT not in labels:
        labels = [
            BlockLabel.CONTENT if label is BlockLabel.LIKELY else label
            for label in labels
        ]
    indices = range(len(blocks))
    before = _find_nearest_decided_blocks(
        indices, labels, [block.shared_depth for block in blocks]
    )
    after = _find_nearest_decided_blocks(
        indices[::-1], labels, [*(block.shared_depth for block in blocks[1:]), 0]
    )[::-1]

    def counts_as_content(neighbour: int | None) -> bool:
        return neighbour is None or labels[neighbour] is not BlockLabel.BOILERPLATE

    for index, (block, label) in enumerate(zip(blocks, labels, strict=True)):
        (previous, previous_depth), (following, following_depth) = (
            before[index],
            after[index],
        )
        if label not in (BlockLabel.LIKELY, BlockLabel.AMBIGUOUS):
            yield label is BlockLabel.CONTENT
        elif label is BlockLabel.LIKELY:
            yield counts_as_content(previous) or counts_as_content(following)
        elif block.heading:
            # Keep the article title even if links follow it.
            yield counts_as_content(following) or block.heading == "h1"
        else:
            yield max(
                (previous_depth, counts_as_content(previous)),
                (following_depth, counts_as_content(following)),
            )[1]


def _find_nearest_decided_blocks(
    order: range, labels: Sequence[BlockLabel], depths: Sequence[int]
) -> list[tuple[int | None, int]]:
    """For each block in ``order``, return the last resolved block before it and their common ancestor's depth.

    ``depths`` holds the common ancestor depth of each block and its predecessor in the traversal.
    """
    nearest, last_resolved, depth = [], None, 0
    for index in order:
        depth = (
            depths[index]
            if last_resolved == index - order.step
            else min(depth, depths[index])
        )
        nearest.append((last_resolved, depth))
        if labels[index] not in (BlockLabel.LIKELY, BlockLabel.AMBIGUOUS):
            last_resolved = index
    return nearest
