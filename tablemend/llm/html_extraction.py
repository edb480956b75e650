"""Main content extraction from web pages using line-block text density.

A page is stripped of markup and treated as a sequence of lines, with blank lines between layout regions. Summing line
lengths over a sliding window gives a text density that rises where body text starts and drops to zero where it ends.
The page is split into segments at zero density, and the highest-scoring segment is kept from the point where it reaches
the density threshold. Link text is not counted, so menus and teaser lists also act as segment boundaries. Pages are
processed within their partitions, without a shuffle.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, dropwhile, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from tablemend.llm.batches import map_texts, with_output
from tablemend.llm.html_lines import Element, Line, extract_text_lines

# Score multiplier for a segment marked up as an article or main region, applied again if the headline introduces it.
EMPHASIS_WEIGHT = 4


@dataclass(frozen=True)
class _LineSegment:
    """Lines between zero-density gaps: their indices (``numbers``) and the window total starting at each (``sums``)."""

    numbers: Sequence[int]
    sums: Sequence[int]

    def from_surge(self, threshold: int) -> Sequence[int]:
        """Return the line indices starting at the first window that reaches ``threshold``; empty if none does."""
        start = next(
            (i for i, total in enumerate(self.sums) if total >= threshold),
            len(self.sums),
        )
        return self.numbers[start:]


def _get_parent_container(container: Element) -> Element | None:
    return container.parent and container.parent.box


def _layout_signature(line: Line) -> tuple:
    """Return a key shared by lines in similar sibling containers, as in an article with one container per paragraph.

    Unlabelled multi-line containers other than sections are treated as separate layout regions and get distinct keys.
    """
    container = line.element.box
    key = (
        container.label
        if container.label or container.lines == 1 or container.tag == "section"
        else container.number
    )
    return (
        _get_parent_container(container),
        container.tag.replace("th", "td"),
        key,
        line.element.block is container,
    )


def _find_main_container(lines: Sequence[Line]) -> Element:
    """Return the article enclosing the text's midpoint, or else the smallest container holding most of the text."""
    totals = list(accumulate(line.plain for line in lines))
    lower, median, upper = (
        lines[bisect_left(totals, totals[-1] * q)].element
        for q in (1 / 6, 1 / 2, 5 / 6)
    )
    container = median.box
    while not (container.holds(lower) and container.holds(upper)):
        container = _get_parent_container(container)
    return median.article or container


def _is_near_container(container: Element, main_container: Element) -> bool:
    """Return whether ``container`` is the main container or lies within its non-root parent container."""
    parent = _get_parent_container(main_container)
    return container is main_container or bool(
        parent and parent.parent and parent.holds(container)
    )


def _drop_menu_lines(lines: Sequence[Line]) -> Iterator[Line]:
    """Drop runs of link-heavy lines. Keep a lone line with one or two links, as it may be a paragraph or headline."""
    for is_link_heavy, run in groupby(
        lines, lambda line: line.links > 0 and 4 * line.plain < len(line.text)
    ):
        run = list(run)
        if not is_link_heavy or (len(run) == 1 and run[0].links < 3):
            yield from run


@dataclass(frozen=True)
class LineBlocks:
    """Main text extractor that measures text density over a sliding window of ``window`` lines.

    Content starts at the first window with at least ``surge`` characters, or at the peak density in shorter articles.
    """

    window: int = 3
    surge: int = 86

    def __post_init__(self) -> None:
        if self.window < 2 or self.surge < 1:
            raise ValueError(
                "a window has at least two lines, and a surge at least one character"
            )

    def main_text(self, markup: str) -> str:
        lines = extract_text_lines(markup)
        segments = list(self._stretches(lines))
        if not segments:
            return ""
        main_segment = max(segments, key=lambda segment: self._weight(lines, segment))
        selected = set(main_segment.from_surge(min(self.surge, max(main_segment.sums))))
        main_container = _find_main_container([lines[i] for i in sorted(selected)])

        # Images and ads can split an article into several segments. Also include dense segments in containers of the
        # same class, and every line inside the main container, however short.
        signatures = {
            _layout_signature(lines[i]) for i in selected if lines[i].element.box.label
        }
        for segment in () if main_container.article else segments:
            selected.update(
                i
                for i in segment.from_surge(self.surge)
                if _layout_signature(lines[i]) in signatures
            )
        selected.update(
            i
            for i in main_segment.numbers
            if _is_near_container(lines[i].element.box, main_container)
        )
        selected.update(
            i
            for i, line in enumerate(lines)
            if main_container.parent and main_container.holds(line.element)
        )
        start = min(selected)
        if (
            start
            and self._is_headline(lines[start - 1])
            and lines[start].element.block.tag not in ("h1", "h2")
        ):
            selected.add(start - 1)
        return " ".join(
            line.text for line in _drop_menu_lines([lines[i] for i in sorted(selected)])
        )

    def _blank_lines(self, line: Line, other: Line) -> int:
        """Return the number of blank lines to insert between adjacent lines. A full window of them ends a segment."""
        first = line.element.box
        second = other.element.box
        if first is second:
            return 0
        outer = (
            first
            if _get_parent_container(second) is first
            else second if _get_parent_container(first) is second else None
        )
        is_near = _layout_signature(line) == _layout_signature(other) or (
            outer is not None and outer.parent is not None
        )
        return 1 if is_near and first.article is second.article else self.window

    def _stretches(self, lines: Sequence[Line]) -> Iterator[_LineSegment]:
        rows = list(
            accumulate(
                (1 + self._blank_lines(*pair) for pair in zip(lines, lines[1:])),
                initial=0,
            )
        )
        row_to_line = dict(zip(rows, range(len(lines))))
        lengths = [
            lines[row_to_line[row]].plain if row in row_to_line else 0
            for row in range(rows[-1] + self.window)
        ]
        prefix_sums = list(accumulate(lengths, initial=0))
        window_sums = [
            end - start for start, end in zip(prefix_sums, prefix_sums[self.window :])
        ]
        for has_text, run in groupby(
            range(len(window_sums)), lambda row: window_sums[row] > 0
        ):
            if has_text:
                text_rows = [
                    row
                    for row in dropwhile(lambda row: not lengths[row], run)
                    if row in row_to_line
                ]
                yield _LineSegment(
                    [row_to_line[row] for row in text_rows],
                    [window_sums[row] for row in text_rows],
                )

    @staticmethod
    def _is_headline(line: Line) -> bool:
        return "h1" in line.element.within

    def _weight(self, lines: Sequence[Line], segment: _LineSegment) -> tuple[bool, int]:
        """Return a segment's ranking key. Segments with the page headline rank first; ties go to the earlier segment.

        Only the container with the most text is scored, so a long comment thread cannot outrank the article.
        """
        segment_lines = [lines[i] for i in segment.numbers]
        start = segment.numbers[0]
        article = segment_lines[0].element.article
        is_main = "main" in segment_lines[0].element.within
        char_counts = Counter()
        for line in segment_lines:
            char_counts[
                (
                    _layout_signature(line)
                    if line.element.block is line.element.box
                    else line.element.box
                )
            ] += line.plain
        body_chars = sum(
            line.plain for line in segment_lines if not self._is_headline(line)
        )
        has_headline = (
            "h1" in article.landmarks
            if article
            else self.surge <= body_chars < char_counts.total()
        )
        is_near_headline = any(
            map(
                self._is_headline, lines[max(start - 1, 0) : start + len(segment_lines)]
            )
        )
        return has_headline, EMPHASIS_WEIGHT ** (
            bool(article or is_main) + is_near_headline
        ) * max(char_counts.values())

    def __call__(self, pages: pa.Array) -> pa.Array:
        return pa.array(
            map(self.main_text, pages.to_pylist()), pa.string(), size=len(pages)
        )


def extract_main_text(
    pages: DataFrame,
    blocks: LineBlocks = LineBlocks(),
    html: str = "html",
    output: str = "text",
) -> DataFrame:
    """Add a column with each full page's main text, excluding markup, menus, headers, footers, ads, forms and comments.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in document order.
    Null or empty pages, and pages with only links and boilerplate, produce an empty string. If segments tie on score,
    the first is used. Duplicate rows get identical results, and empty input produces empty output. An existing column
    with the same name as ``output`` is preserved as ``input_<output>``.
    """
    return with_output(
        pages, output, map_texts(pages.sparkSession, html, blocks, "string")
    )
