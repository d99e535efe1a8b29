"""Wrapper induction: infer a site's template from its pages and extract each page's article.

Boxes that align across pages share a slot. Text that is constant within a slot is boilerplate. The
variable slot with the most prose is taken to be the article, which distinguishes it from ads and
comments that also vary between pages.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from zlib import crc32

from termhouse.llm.page_tree import Block, Box, Page, Shape
from termhouse.llm.tree_matching import Matching, match_trees, tree_size

_LAYOUT_SIMILARITY_THRESHOLD = 0.5
_CONTENT_SIMILARITY_THRESHOLD = 0.5
_MAJORITY_THRESHOLD = 0.8
# Article text shared by fewer pages than this may match by chance.
_MIN_SUPPORT = 3
_PROSE_TAGS = {"dl", "figure", "ol", "table", "ul"}
_GENERIC_LABELS = {"div", "td"}
_DECLARED_BONUS = 3

Slot = int


def extract_articles(pages: Sequence[Page]) -> list[str]:
    """Extract the article text of each page, given pages from a single site."""
    layouts: list[Shape] = []
    slot_ids: dict[tuple, Slot] = {}
    page_slots = [_assign_slots(page.root, layouts, slot_ids) for page in pages]
    # Deduplicate pages, since duplicates are not evidence that text is boilerplate.
    unique_pages = {
        tuple(block.text for block in page.blocks): i for i, page in enumerate(pages)
    }
    wrapper = _Wrapper([(pages[i], page_slots[i]) for i in unique_pages.values()])
    return [wrapper.article(page, slots) for page, slots in zip(pages, page_slots)]


def _assign_slots(
    root: Box, layouts: list[Shape], slot_ids: dict[tuple, Slot]
) -> dict[Box, Slot]:
    """Map boxes to slots using the first similar layout, registering a new one if none matches.

    ``slot_ids`` holds all slots assigned so far, keyed by parent slot and path step.
    """
    shape = root.shape()

    def is_similar(layout: Shape) -> bool:
        min_size = min(tree_size(shape), tree_size(layout))
        return match_trees(shape, layout).size > _LAYOUT_SIMILARITY_THRESHOLD * min_size

    layout_id = next(
        (i for i, layout in enumerate(layouts) if is_similar(layout)), len(layouts)
    )
    if layout_id == len(layouts):
        layouts.append(shape)
    slots = {}
    stack = [(root, (None, layout_id), match_trees(shape, layouts[layout_id]))]
    while stack:
        box, slot_key, matching = stack.pop()
        slot = slots[box] = slot_ids.setdefault(slot_key, len(slot_ids))
        matches = {i: (j, submatch) for i, j, submatch in matching.children}
        unmatched: Counter[str] = Counter()
        for i, child in enumerate(box.children):
            unmatched[child.label] += i not in matches
            step, submatch = matches.get(
                i, ((child.label, unmatched[child.label]), Matching(0))
            )
            stack.append((child, (slot, step), submatch))
    return slots


@dataclass(eq=False)
class _FieldStats:
    """Text statistics across pages for one block kind within one slot."""

    pages: int = 0
    holders: dict[str, list[int]] = field(default_factory=dict)
    chars: int = 0
    link_chars: int = 0

    def is_constant(self, text: str, peers: int) -> bool:
        """Return whether the text appears on most pages.

        The denominator is at least ``peers``, the number of pages sharing the article's slot.
        """
        min_pages = max(_MIN_SUPPORT, _MAJORITY_THRESHOLD * max(self.pages, peers))
        return len(self.holders.get(text, ())) >= min_pages

    def constant_chars(self, peers: int) -> int:
        return sum(
            chars
            for text, chars in self.returning.items()
            if self.is_constant(text, peers)
        )

    @cached_property
    def returning(self) -> dict[str, int]:
        """Texts found on multiple pages, mapped to their total character count across pages."""
        return {
            text: len(text) * len(ids)
            for text, ids in self.holders.items()
            if len(ids) > 1
        }

    @cached_property
    def prose(self) -> float:
        """Estimated non-link character count of the distinct texts, or 0 if nothing varies."""
        if not self.pages or min(map(len, self.holders.values())) == self.pages > 1:
            return 0
        return sum(map(len, self.holders)) * (1 - self.link_chars / self.chars)

    @property
    def is_links(self) -> bool:
        return self.link_chars > _MAJORITY_THRESHOLD * self.chars


class _Wrapper:
    def __init__(self, samples: list[tuple[Page, dict[Box, Slot]]]) -> None:
        self._witnesses = samples
        self._fields: dict[Slot, dict[str, _FieldStats]] = defaultdict(
            lambda: defaultdict(_FieldStats)
        )
        self._pages_with: Counter[Slot] = Counter()
        self._stories: dict[int, set[int]] = {}
        self._rotating: dict[_FieldStats, bool] = {}
        for page_id, (page, slots) in enumerate(samples):
            self._learn(page_id, page, slots)

    def _learn(self, page_id: int, page: Page, slots: dict[Box, Slot]) -> None:
        self._pages_with.update(slots.values())
        for box, kind in {(block.box, block.kind) for block in page.blocks}:
            self._fields[slots[box]][kind].pages += 1
        for block in set(page.blocks):
            stats = self._fields[slots[block.box]][block.kind]
            stats.holders.setdefault(block.text, []).append(page_id)
            stats.chars += len(block.text)
            stats.link_chars += block.link_chars

    def article(self, page: Page, slots: dict[Box, Slot]) -> str:
        if not page.blocks:
            return ""
        main = self._main_box(page, slots)
        body_stats = self._fields[slots[main]].values()
        peers = self._pages_with[slots[main]]
        constant_chars = sum(stats.constant_chars(peers) for stats in body_stats)
        # A mostly constant body indicates near-duplicate pages rather than boilerplate.
        varies = 2 * constant_chars < sum(stats.chars for stats in body_stats)

        def is_boilerplate(block: Block) -> bool:
            stats = self._fields[slots[block.box]][block.kind]
            if stats.is_constant(block.text, peers):
                return True
            is_named = "." in block.kind
            if block.is_headline or (block.box is main and not is_named):
                return False
            # Short list and table entries can recur across articles without being ads.
            is_entry = block.box.tag in (*_PROSE_TAGS, "td") and not is_named
            return stats.is_links or (not is_entry and self._rotates(stats))

        blocks = _get_article_blocks(main, page.blocks)
        return " ".join(
            block.text for block in blocks if not (varies and is_boilerplate(block))
        )

    def _rotates(self, stats: _FieldStats) -> bool:
        """Return whether the field's texts recur across different articles, like rotating ads."""
        if stats not in self._rotating:
            chars = sum(
                n
                for text, n in stats.returning.items()
                if self._differ(stats.holders[text])
            )
            self._rotating[stats] = (
                stats.pages >= _MIN_SUPPORT
                and chars > _MAJORITY_THRESHOLD * stats.chars
            )
        return self._rotating[stats]

    def _differ(self, page_ids: list[int]) -> bool:
        """Return whether any of these sample pages is not a near-duplicate of the first."""
        shingle_sets = map(self._story, page_ids)
        first = next(shingle_sets)
        return any(
            len(first & other)
            <= _CONTENT_SIMILARITY_THRESHOLD * min(len(first), len(other))
            for other in shingle_sets
        )

    def _story(self, page_id: int) -> set[int]:
        """Return hashed two-word shingles of a sample page's main box, excluding constant text."""
        if page_id not in self._stories:
            page, slots = self._witnesses[page_id]
            main = self._main_box(page, slots)
            fields = self._fields[slots[main]]
            peers = self._pages_with[slots[main]]
            blocks = [b for b in page.blocks if b.box is main]
            blocks = [
                b for b in blocks if not fields[b.kind].is_constant(b.text, peers)
            ]
            # Prefer unnamed paragraphs, since a named one may itself be an ad.
            content_blocks = [b for b in blocks if "." not in b.kind] or blocks
            bigrams = pairwise(word for b in content_blocks for word in b.text.split())
            self._stories[page_id] = {
                crc32(ascii(bigram).encode()) for bigram in bigrams
            }
        return self._stories[page_id]

    def _main_box(self, page: Page, slots: dict[Box, Slot]) -> Box:
        """Return the box whose slot has the most variable prose, weighting its children by 0.5."""
        scores: Counter[Box] = Counter()
        containers: dict[Box | None, tuple[Box, ...]] = {None: ()}
        for box in page.root.descent():
            ancestors = containers[box.parent]
            containers[box] = (
                ancestors if box.tag in _PROSE_TAGS else (box, *ancestors[:1])
            )
        for box in dict.fromkeys(block.box for block in page.blocks):
            prose_chars = sum(
                stats.prose for stats in self._fields[slots[box]].values()
            )
            for container, weight in zip(containers[box], (1, 0.5)):
                scores[container] += weight * prose_chars
        headline_boxes = {block.box for block in page.blocks if block.is_headline}

        def score_box(box: Box) -> tuple[float, bool]:
            has_article_markup = box in headline_boxes or box.article is not None
            return (
                scores[box] * (_DECLARED_BONUS if has_article_markup else 1),
                has_article_markup,
            )

        return max(scores, key=score_box)


def _get_article_blocks(main: Box, blocks: list[Block]) -> list[Block]:
    """Return the blocks in the main box's article element, or in the box and same-label siblings.

    If these contain no headline, start from the closest preceding one under the same parent.
    """
    root = main.article or main
    sections = {root}
    if root.parent and root.tag != "article" and root.label not in _GENERIC_LABELS:
        sections = {box for box in root.parent.children if box.label == root.label}
    article_boxes = {box for section in sections for box in section.descent()}
    block_indices = [i for i, block in enumerate(blocks) if block.box in article_boxes]

    start = block_indices[0]
    if root.parent and not any(blocks[i].is_headline for i in block_indices):
        parent_subtree = set(root.parent.descent())
        headline_indices = (i for i in reversed(range(start)) if blocks[i].is_headline)
        start = next(
            (i for i in headline_indices if blocks[i].box in parent_subtree), start
        )
    return [blocks[i] for i in (*range(start, block_indices[0]), *block_indices)]
