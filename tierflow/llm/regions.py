"""Main content selection among a page's dense regions, those with a high text-to-tag ratio.

Notices, sidebars and comments also contain prose, so the article is identified by structure: it
follows the title and its paragraphs share a container, whereas each comment has its own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field

import numpy as np

from tierflow.llm.markup import HEADING_TAGS, TEXT_BLOCK_TAGS, Element, Line

# Minimum ratio of the article's dense text to that of another candidate, such as a long comment.
MIN_ARTICLE_FRACTION = 0.3
# Maximum number of lines between an article's title and its region.
MAX_TITLE_DISTANCE = 2


@dataclass
class _Candidate:
    """A group of dense `lines` with similar markup.

    `boxes` totals their text per container, and `passages` per multiline container (see
    `_find_multiline_container`).
    """

    lines: list[int] = field(default_factory=list)
    boxes: Counter[Element] = field(default_factory=Counter)
    passages: Counter[Element] = field(default_factory=Counter)

    @property
    def weight(self) -> float:
        """The largest text total of any multiline container, so separate comments do not add up."""
        return max(self.passages.values())

    @property
    def runs_on(self) -> bool:
        """Whether any multiline container holds more than one of the candidate's lines."""
        return len(self.lines) > len(self.passages)


def find_content_region(
    lines: Sequence[Line], blocks: Sequence[Element], weights: np.ndarray
) -> range:
    """Return the range of lines that make up the article.

    `weights` is the amount of dense text per line and must have at least one nonzero entry. The
    range spans the article's dense lines and is expanded to the enclosing `article` element, or
    otherwise to adjacent lines with similar markup, plus any nearby title.
    """
    containers = [_find_multiline_container(line.box) for line in lines]
    dense_indices = np.flatnonzero(weights).tolist()
    prose_indices = [
        i for i in dense_indices if lines[i].block not in HEADING_TAGS
    ] or dense_indices
    group_keys = _line_group_keys(lines, containers, prose_indices)
    candidates_by_key = defaultdict(_Candidate)
    for i in prose_indices:
        candidate = candidates_by_key[group_keys[i], lines[i].block in TEXT_BLOCK_TAGS]
        candidate.lines.append(i)
        candidate.boxes[lines[i].box] += weights[i]
        candidate.passages[containers[i]] += weights[i]
    candidates = list(candidates_by_key.values())
    return _expand_region(
        _find_candidate_after_title(lines, candidates)
        or _find_first_large_candidate(candidates),
        lines,
        blocks,
        group_keys,
    )


def _find_multiline_container(container: Element) -> Element:
    """Return the innermost multiline container, since some sites wrap each paragraph separately."""
    while container.end - container.first == 1 and container.box:
        container = container.box
    return container


def _line_group_keys(
    lines: Sequence[Line], containers: Sequence[Element], prose_indices: Sequence[int]
) -> list[Hashable]:
    """Return a grouping key per line, shared by lines that may belong to the same text.

    Plain containers have indistinguishable markup, so they are grouped only if they are siblings
    that each have multiple prose lines.
    """
    counts = Counter((containers[i], lines[i].box.path) for i in prose_indices)

    def build_key(path: int, container: Element) -> Hashable:
        if not container.is_plain:
            return path
        return (
            (path, "under", container.box)
            if counts[container, path] > 1
            else (path, "in", container)
        )

    return [
        build_key(line.box.path, container)
        for line, container in zip(lines, containers, strict=True)
    ]


def _find_candidate_after_title(
    lines: Sequence[Line], candidates: Sequence[_Candidate]
) -> list[int]:
    """Return the line indices of the best candidate after a title, unless it is a lead or caption."""
    candidate_by_line = {
        i: candidate for candidate in candidates for i in candidate.lines
    }
    matches = [
        (candidate_by_line[i], i)
        for title_index, line in enumerate(lines)
        if line.block == "h1"
        for i in range(title_index + 1, title_index + MAX_TITLE_DISTANCE + 2)
        if i in candidate_by_line
    ]
    if not matches:
        return []
    best, start = max(
        matches,
        key=lambda match: (match[0].runs_on, _title_proximity_score(lines, *match)),
    )
    if best.weight < MIN_ARTICLE_FRACTION * max(
        max(other.boxes.values()) for other in candidates
    ):
        return []
    if not best.runs_on and any(
        other.runs_on and other.weight > best.weight for other in candidates
    ):
        return []
    return [i for i in best.lines if i >= start]


def _title_proximity_score(
    lines: Sequence[Line], candidate: _Candidate, start: int
) -> float:
    """Return the candidate's weight, discounted unless it directly follows the title."""
    return candidate.weight * (
        1 if lines[start - 1].block == "h1" else MIN_ARTICLE_FRACTION
    )


def _find_first_large_candidate(candidates: Sequence[_Candidate]) -> list[int]:
    """Return the first large candidate's line indices. Isolated lines need the maximum weight."""
    max_weight = max(candidate.weight for candidate in candidates)
    eligible = (
        c
        for c in candidates
        if c.weight >= max_weight * (MIN_ARTICLE_FRACTION if c.runs_on else 1)
    )
    return next(eligible).lines


def _expand_region(
    seeds: Sequence[int],
    lines: Sequence[Line],
    blocks: Sequence[Element],
    group_keys: Sequence[Hashable],
) -> range:
    def matches_seed(i: int) -> bool:
        is_compatible = (
            lines[i].block in TEXT_BLOCK_TAGS
            or lines[seeds[0]].block not in TEXT_BLOCK_TAGS
        )
        return is_compatible and group_keys[i] == group_keys[seeds[0]]

    first, end = seeds[0], seeds[-1] + 1
    enclosing_blocks = (
        block for block in blocks if block.first <= first and end <= block.end
    )
    if article := next(
        (block for block in enclosing_blocks if block.tag == "article"), None
    ):
        first, end = article.first, article.end
    else:
        seed_containers = {lines[i].box for i in seeds}
        line_indices = [
            i for i, line in enumerate(lines) if line.box in seed_containers
        ]
        first, end = line_indices[0], line_indices[-1] + 1
        while first and matches_seed(first - 1):
            first -= 1
        while end < len(lines) and matches_seed(end):
            end += 1
    if all(line.block != "h1" for line in lines[first:end]):
        preceding_indices = reversed(
            range(max(first - MAX_TITLE_DISTANCE - 1, 0), first)
        )
        first = next((i for i in preceding_indices if lines[i].block == "h1"), first)
    return range(first, end)
