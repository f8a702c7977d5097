"""Union-free regular expressions over token streams, and their alignment (Crescenzi et al., 2001).

An expression is a tree of elements, groups and text slots, each of which may be optional or
repeated. A page is also an expression. Aligning two expressions resolves every mismatch: differing
text makes a slot variable, a node present on only one side becomes optional, and adjacent repeats
collapse into one repeated node. The result matches everything that either input matched.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

from stagetrail.llm.markup import BlockStart, Text, tokens

SLOT, GROUP = "#text", "#group"
# Minimum number of distinct articles a text must appear with to count as part of the template.
MIN_SUPPORT = 3

_MAX_GROUP_LENGTH = 4
_MAX_DEPTH = 80


@dataclass(slots=True)
class Node:
    """An element, a group or a text slot.

    Attributes:
        label: The alignment key. Two nodes can align only if their labels are equal.
        seen: Number of page fragments merged into this node.
        chars: For a slot, the total characters in those fragments; `linked` of them are link text.
        constant: For a slot whose text has never varied, the checksum of that text.
        witnesses: Checksums of up to `MIN_SUPPORT` articles that the constant text appeared with.
        texts: For a slot of a single page, its (position, text) pairs. Not serialized.
    """

    tag: str
    label: str
    is_furniture: bool = False
    optional: bool = False
    repeated: bool = False
    seen: int = 1
    chars: int = 0
    linked: int = 0
    constant: int | None = None
    witnesses: list[int] = field(default_factory=list)
    parts: list[Node] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)

    def __str__(self) -> str:
        inner = "".join(map(str, self.parts))
        body = {SLOT: "#text" if self.constant is None else "#const", GROUP: inner}
        body = body.get(self.tag, f"<{self.label}>{inner}</{self.tag}>")
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.parts[::-1]

    def opening(self) -> tuple[str, ...]:
        """Return this node's token prefix: the labels on the path to its first text slot."""
        return (self.label, *self.parts[0].opening()) if self.parts else (self.label,)

    def to_json(self) -> str:
        return json.dumps(
            self, default=lambda node: [getattr(node, f) for f in Node.__slots__[:-1]]
        )

    @classmethod
    def from_json(cls, serialized: str) -> Node:
        def deserialize(values: list) -> Node:
            return cls(*values[:-1], [deserialize(child) for child in values[-1]])

        return deserialize(json.loads(serialized))


def page_expression(html: str) -> Node:
    """Parse a page into an expression, dropping textless elements and flattening deep nesting."""
    stack = [Node(GROUP, "page")]
    for position, token in enumerate(tokens(html)):
        if isinstance(token, Text):
            slot = Node(SLOT, SLOT, chars=len(token.text), linked=token.linked)
            slot.constant, slot.texts = zlib.crc32(token.text.encode()), [
                (position, token.text)
            ]
            stack[-1].parts.append(slot)
        elif isinstance(token, BlockStart):
            needs_node = (
                len(stack) < _MAX_DEPTH or token.is_furniture > stack[-1].is_furniture
            )
            stack.append(Node(*token) if needs_node else stack[-1])
        elif (closed := stack.pop()) is not stack[-1] and closed.parts:
            closed.parts = _collapse_repeats(closed.parts)
            stack[-1].parts.append(closed)
    page = stack[0]
    page.parts = _collapse_repeats(page.parts)
    checksum = _article_checksum(page)
    for node in page.walk():
        if node.constant is not None:
            node.witnesses = [checksum]
    return page


def generalise(wrapper: Node, sample: Node) -> Node:
    """Generalise `wrapper` in place to also match `sample`, which must not be reused afterwards."""
    wrapper.is_furniture &= sample.is_furniture
    wrapper.optional |= sample.optional
    wrapper.repeated |= sample.repeated
    wrapper.seen += sample.seen
    if wrapper.tag == SLOT:
        wrapper.chars += sample.chars
        wrapper.linked += sample.linked
        wrapper.texts += sample.texts
        if wrapper.constant != sample.constant:
            wrapper.constant, wrapper.witnesses = None, []
        else:
            wrapper.witnesses = sorted({*wrapper.witnesses, *sample.witnesses})[
                :MIN_SUPPORT
            ]
        return wrapper
    pairs, wrapper.parts = align(wrapper.parts, sample.parts), []
    for left, right in pairs:
        node = generalise(left, right) if left and right else left or right
        node.optional |= not (left and right)
        wrapper.parts.append(node)
    return wrapper


def align(left: list[Node], right: list[Node]) -> list[tuple[Node | None, Node | None]]:
    """Align two node sequences in order, allowing gaps of any length."""
    if len(left) == len(right) == 1 and left[0].label == right[0].label:
        return [(left[0], right[0])]
    left, right = _apply_matching_groups(right, left), _apply_matching_groups(
        left, right
    )
    pairs, i, j = [], 0, 0
    for left_pos, right_pos in _find_aligned_pairs(left, right):
        pairs += [(node, None) for node in left[i:left_pos]]
        pairs += [(None, node) for node in right[j:right_pos]]
        pairs.append((left[left_pos], right[right_pos]))
        i, j = left_pos + 1, right_pos + 1
    return (
        pairs
        + [(node, None) for node in left[i:]]
        + [(None, node) for node in right[j:]]
    )


def _article_checksum(page: Node) -> int:
    """Checksum the article text, ignoring marked-up boilerplate so that duplicates match."""

    def iter_texts(node: Node) -> Iterator[str]:
        yield from (text for _, text in node.texts)
        for child in node.parts:
            yield from () if child.is_furniture else iter_texts(child)

    regions = [node for node in page.walk() if node.tag == "article"] or [page]
    return zlib.crc32(
        "".join(text for region in regions for text in iter_texts(region)).encode()
    )


class _SiblingIndex:
    """An index from each token prefix and label to its positions in a sequence of siblings."""

    def __init__(self, prefixes: list[tuple[str, ...]]) -> None:
        self.positions: dict[tuple[str, ...] | str, list[int]] = defaultdict(list)
        for pos, prefix in enumerate(prefixes):
            self.positions[prefix].append(pos)
            self.positions[prefix[0]].append(pos)

    def find(self, key: tuple[str, ...] | str, start: int, end: int) -> int | None:
        positions = self.positions[key]
        first = bisect_left(positions, start)
        return (
            positions[first]
            if first < len(positions) and positions[first] < end
            else None
        )


def _find_aligned_pairs(left: list[Node], right: list[Node]) -> list[tuple[int, int]]:
    """Return the positions of aligned nodes, ascending on both sides.

    Token prefixes that occur equally often on both sides, as template blocks do, are paired first
    as anchors, so that a search for a paragraph cannot skip past them. Between anchors, each side
    is searched for the other's next node by full prefix, falling back to its label. The side with
    surplus nodes skips ahead, so that the wrapper does not grow with every merged article.
    """
    prefixes = [node.opening() for node in left], [node.opening() for node in right]
    if prefixes[0] == prefixes[1]:
        return [(pos, pos) for pos in range(len(left))]
    left_index, right_index = map(_SiblingIndex, prefixes)

    def align_range(
        i: int, j: int, left_end: int, right_end: int
    ) -> Iterator[tuple[int, int]]:
        def search(left_key, right_key) -> list[tuple[int, int]]:
            pairs = (left_index.find(right_key, i, left_end), j), (
                i,
                right_index.find(left_key, j, right_end),
            )
            return [pair for pair in pairs if None not in pair]

        def score_pair(pair: tuple[int, int]) -> tuple[int, int]:
            return min(left_end - pair[0], right_end - pair[1]), -sum(pair)

        while i < left_end and j < right_end:
            if prefixes[0][i] != prefixes[1][j]:
                if right_index.find(left[i].label, j, right_end) is None:
                    i += 1
                    continue
                if left_index.find(right[j].label, i, left_end) is None:
                    j += 1
                    continue
                candidates = search(prefixes[0][i], prefixes[1][j]) or search(
                    left[i].label, right[j].label
                )
                i, j = max(candidates, key=score_pair)
            yield i, j
            i, j = i + 1, j + 1

    # Groups are not anchors: varied prose produces many of them, and some match by chance.
    keys = {
        key for key, node in zip(prefixes[1], right, strict=True) if node.tag != GROUP
    }
    positions = (
        (left_index.positions[key], right_index.positions[key]) for key in keys
    )
    anchors = [
        pair
        for a, b in positions
        if len(a) == len(b)
        for pair in zip(a, b, strict=True)
    ]
    matches, start = [], (0, 0)
    for i, j in _longest_increasing_subsequence(sorted(anchors)):
        matches += [*align_range(*start, i, j), (i, j)]
        start = i + 1, j + 1
    return [*matches, *align_range(*start, len(left), len(right))]


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of the sorted `pairs` whose second elements also increase."""
    tails, chains = [], [None]
    for pair in pairs:
        length = bisect_left(tails, pair[1])
        tails[length : length + 1] = [pair[1]]
        chains[length + 1 : length + 2] = [(pair, chains[length])]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _make_group(nodes: list[Node]) -> Node:
    label = f"({' '.join(node.label for node in nodes)})"
    return (
        nodes[0]
        if len(nodes) == 1
        else Node(GROUP, label, seen=nodes[0].seen, parts=nodes)
    )


def _apply_matching_groups(other: list[Node], nodes: list[Node]) -> list[Node]:
    """Group the runs of `nodes` that occur once here but match a repeated group in `other`."""
    widths = {node.label: len(node.parts) for node in other if node.tag == GROUP}
    for width in dict.fromkeys(widths.values()):
        grouped, pos = [], 0
        while pos < len(nodes):
            candidate = _make_group(nodes[pos : pos + width])
            is_group = widths.get(candidate.label) == width
            grouped.append(candidate if is_group else nodes[pos])
            pos += width if is_group else 1
        nodes = grouped
    return nodes


def _collapse_repeats(nodes: list[Node]) -> list[Node]:
    """Collapse adjacent nodes or short sequences with equal prefixes into one repeated node."""
    if len(nodes) < 2:
        return nodes
    for width in range(1, min(_MAX_GROUP_LENGTH, len(nodes) // 2) + 1):
        prefixes = [node.opening() for node in nodes]
        collapsed = []
        pos = 0
        while pos < len(nodes):
            first, end = nodes[pos], pos + width
            if prefixes[pos:end] == prefixes[end : end + width]:
                first = _make_group(nodes[pos:end])
                while prefixes[pos : pos + width] == prefixes[end : end + width]:
                    generalise(
                        first, _make_group(nodes[end : end + width])
                    ).repeated = True
                    end += width
                pos = end - 1
            collapsed.append(first)
            pos += 1
        nodes = collapsed
    return nodes
