"""Extract a page's main text by removing the template it shares with neighbouring pages."""

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate, chain

from casecurve.llm.alignment import find_lcs_positions
from casecurve.llm.html_lines import Element, Line

# Weight multiplier for the container of the first text after the headline, applied when selecting the article body.
_LEAD_BONUS = 4

# Minimum weight factor for a line inside an <article> element, even if every neighbour shares it.
_MIN_ARTICLE_WEIGHT = 0.25


def difference(
    lines: Sequence[Line], neighbours: Iterable[Sequence[Line]]
) -> tuple[str, int, int, int]:
    """Return a page's main text, the number of neighbours used, and the counts of shared and marginal lines dropped.

    A neighbour is ignored if it shares no lines (a different template) or if it matches everything except links and
    boilerplate (a duplicate of the page).
    """
    texts = [line.text for line in lines]
    prose = {
        i
        for i, line in enumerate(lines)
        if line.plain_length and not line.element.furniture
    }
    alignments = (
        find_lcs_positions(texts, [line.text for line in neighbour])
        for neighbour in neighbours
    )
    templates = [
        aligned
        for aligned in alignments
        if aligned and set(prose or range(len(lines))).difference(aligned)
    ]
    match_counts = Counter(chain.from_iterable(templates))
    selected = _ComparedPage(
        lines, [match_counts[i] / max(len(templates), 1) for i in range(len(lines))]
    ).article()
    n_shared = len(match_counts.keys() - selected)
    return (
        "\n".join(texts[i] for i in selected),
        len(templates),
        n_shared,
        len(lines) - len(selected) - n_shared,
    )


class _ComparedPage:
    """A page's lines, addressed by index, each with the fraction of neighbours that also contain it.

    A line's weight is its length excluding link text, discounted as that fraction grows.
    """

    def __init__(self, lines: Sequence[Line], shared_ratios: Sequence[float]):
        self.lines = lines
        self.shared = shared_ratios
        self.elements = [line.element for line in lines]
        self.weights = [
            (line.plain_length + 0.01)
            * max((1 - ratio) ** 2, _MIN_ARTICLE_WEIGHT if line.element.article else 0)
            for line, ratio in zip(lines, shared_ratios, strict=True)
        ]
        self.headline = next(filter(self._is_headline, range(len(lines))), None)

    def article(self) -> list[int]:
        """Return the indices of the body lines that are not part of the template.

        Two articles can have a sentence in common, so a shared paragraph within the article is kept if at least one
        neighbour lacks it, or if it is inside an ``<article>`` element. A nested block that contains a template line,
        or follows one after the end of the article, is dropped as template along with its page-specific content.
        """
        body = self._body(self._outside_furniture())
        if not body:
            return []
        min_shared = min(self.shared[i] for i in body)
        content = [i for i in body if self.shared[i] == min_shared]
        opening = [i for i in body if self.shared[i] < 1][:2]
        main_styles = {
            self.elements[i].style
            for i in [*opening, max(content, key=self.weights.__getitem__)]
        }
        prose = [
            i
            for i in body
            if self.elements[i].style in main_styles
            and self.shared[i] < 1
            and self._is_plain(i)
        ]
        first, last = (prose[0], prose[-1]) if prose else (0, len(self.lines))
        template = [i for i in body if self.shared[i] == 1]
        content_styles = {self.elements[i].style for i in content} - {
            self.elements[i].style for i in template
        }
        end = next((i for i in template if i > last), len(self.lines))

        def is_article_line(i: int) -> bool:
            element = self.elements[i]
            if not element.article and (
                self.shared[i] == 1 or not self._is_plain(i) and not first < i < last
            ):
                return False
            return (
                element.style in main_styles
                or element.style in content_styles
                and i < end
            )

        return [i for i in body if i == self.headline or is_article_line(i)]

    def _is_plain(self, index: int) -> bool:
        return self.lines[index].plain_length > 0

    def _is_headline(self, index: int) -> bool:
        """Check whether a line is the article's ``<h1>`` headline.

        A site name can also be an ``<h1>``. It is excluded because it is shared or, on a page with no neighbours,
        because it is inside boilerplate.
        """
        element = self.elements[index]
        if element.block.tag != "h1" or self.shared[index] == 1:
            return False
        return (
            bool(element.article)
            or not element.furniture
            or not self.shared[index]
            and any(self.shared)
        )

    def _outside_furniture(self) -> list[int]:
        """Return the indices of lines outside boilerplate elements.

        A boilerplate marker on an element that wraps the article, such as ``with-sidebar``, is ignored.
        """
        prefix_sums = [0, *accumulate(self.weights)]
        landmarks = (
            i
            for i, e in enumerate(self.elements)
            if e.article or e.block.tag in ("h1", "h2")
        )
        anchor = (
            next(filter(self.weights.__getitem__, landmarks), None)
            if self.headline is None
            else self.headline
        )

        def wraps_article(element: Element) -> bool:
            contains_anchor = (
                element.tag == "form"
                if anchor is None
                else element.first <= anchor < element.end
            )
            return (
                contains_anchor
                and 2 * (prefix_sums[element.end] - prefix_sums[element.first])
                > prefix_sums[-1]
            )

        return [
            i
            for i, e in enumerate(self.elements)
            if i == self.headline or not e.furniture or wraps_article(e.furniture)
        ]

    def _body(self, candidates: Sequence[int]) -> list[int]:
        """Return the ``candidates`` from the headline through the highest-weight container and its continuations."""
        containers = {
            i: self.elements[i].article or self.elements[i].container
            for i in candidates
        }
        container_weights = Counter()
        for i, container in containers.items():
            container_weights[container] += self.weights[i]
        if not any(container_weights.values()):
            return []
        if self.headline is not None:
            lead = next(
                (i for i in candidates if i > self.headline and self.weights[i]),
                self.headline,
            )
            container_weights[
                self.elements[self.headline].article or containers[lead]
            ] *= _LEAD_BONUS
        body = max(container_weights, key=container_weights.get)
        template_containers = {
            container for i, container in containers.items() if self.shared[i] == 1
        }
        parts = [
            body,
            *(
                part
                for part in container_weights.keys() - template_containers
                if _is_continuation(part, body)
            ),
        ]
        first = min(
            len(self.lines) if self.headline is None else self.headline,
            *(part.first for part in parts)
        )
        end = max(part.end for part in parts)
        return [i for i in candidates if first <= i < end]


def _is_continuation(part: Element, body: Element) -> bool:
    is_similar = part.style == body.style and (
        part.has_class or part.parent is body.parent
    )
    return is_similar and body.tag not in ("article", "td")
