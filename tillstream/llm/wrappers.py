"""Infer union-free regular expressions over a site's pages by aligning the pages one at a time.

See Crescenzi et al., "RoadRunner: Towards Automatic Data Extraction from Large Web Sites" (2001). A *wrapper* is a
sequence of elements, text slots and groups, each of which may be optional or repeated. A page is a wrapper that
matches only itself. On a text mismatch between two aligned wrappers, the slot becomes variable. On a tag mismatch,
the unmatched nodes become a repetition if they are similar to their neighbours, and optional otherwise.
"""

import json
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher

TEXT, GROUP = "#text", "#group"

# Adjacent nodes with these tags count as a repetition even if no other page has a different number of them.
FLOW_TEXT_TAGS = frozenset(
    [TEXT, "p", "li", "dt", "dd", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote"]
)

_MAX_GROUP_WIDTH = 4


@dataclass(slots=True, eq=False)
class Node:
    """A wrapper tree node: a text slot, a group, or an element whose start and end tags enclose its children.

    ``name`` distinguishes elements with the same tag; ``furniture`` flags those marked up as boilerplate, such as
    menus or adverts. A slot counts its ``pages``, ``texts``, ``characters`` and ``linked`` characters. ``digest``
    is the hash of its texts on a page and ``title`` the hash of the page title; each becomes ``None`` once it
    differs between pages. ``blocks`` holds the text block indices of a single page.
    """

    tag: str
    name: str = ""
    furniture: bool = False
    children: list["Node"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    texts: int = 1
    characters: int = 0
    linked: int = 0
    digest: int | None = None
    title: int | None = None
    blocks: list[int] = field(default_factory=list)

    def __str__(self) -> str:
        """The expression, such as ``<ul>(<li>#text</li>)+</ul>(<div.ad!>#text</div>)?``."""
        body = "".join(map(str, self.children)) or self.tag
        if self.tag not in (TEXT, GROUP):
            body = f"<{self.tag}{'.' * bool(self.name)}{self.name}{'!' * self.furniture}>{body}</{self.tag}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body

    def nodes(self) -> list["Node"]:
        """Return this node and all its descendants in breadth-first order."""
        result = [self]
        for node in result:
            result += node.children
        return result

    def to_json(self) -> str:
        """Serialise the wrapper to JSON, omitting the page-specific ``blocks``."""
        return json.dumps(
            self,
            default=lambda node: [getattr(node, name) for name in node.__slots__[:-1]],
        )

    @classmethod
    def from_json(cls, text: str) -> "Node":
        """Deserialise a wrapper written by :meth:`to_json`."""

        def build_node(fields: list) -> Node:
            node = cls(*fields)
            node.children = [build_node(child) for child in node.children]
            return node

        return build_node(json.loads(text))


def generalise(wrapper: Node, other: Node, same_pages: bool = False) -> Node:
    """Merge ``other`` into ``wrapper`` in place so that it matches both, and sum their counts; do not reuse ``other``.

    Set ``same_pages`` when the two are occurrences of one repetition rather than nodes from different pages.
    """
    wrapper.pages = (
        max(wrapper.pages, other.pages) if same_pages else wrapper.pages + other.pages
    )
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    if wrapper.tag == TEXT:
        wrapper.texts += other.texts
        wrapper.characters += other.characters
        wrapper.linked += other.linked
        wrapper.blocks += other.blocks if same_pages else ()
        if wrapper.title != other.title:
            wrapper.title = None
        if same_pages and None not in (wrapper.digest, other.digest):
            wrapper.digest = hash((wrapper.digest, other.digest))
        elif wrapper.digest != other.digest:
            wrapper.digest = None
    elif _same_labels(wrapper.children, other.children):
        for child, other_child in zip(wrapper.children, other.children):
            generalise(child, other_child, same_pages)
    else:
        pairs = _align(
            _wrap_matching_groups(wrapper.children, other.children),
            _wrap_matching_groups(other.children, wrapper.children),
        )
        wrapper.children = []
        for child, other_child in pairs:
            if child and other_child:
                generalise(child, other_child, same_pages)
            else:
                (child or other_child).optional = True
            append(wrapper.children, child or other_child)
    return wrapper


def append(items: list[Node], item: Node) -> None:
    """Append ``item`` to a sequence, merging any trailing repeated pattern into a repetition."""
    items.append(item)
    while len(items) > 1 and _merge_trailing_repeat(items):
        continue


def match_nodes(page: Node, wrapper: Node) -> Iterator[tuple[Node, Node]]:
    """Yield each page node with its matching wrapper node, skipping nodes that have no match."""
    yield page, wrapper
    page_children = _flatten_groups(page.children)
    wrapper_children = _flatten_groups(wrapper.children)
    for page_node, wrapper_node in _align(page_children, wrapper_children):
        if page_node and not wrapper_node:
            wrapper_node = next(
                (other for other in wrapper_children if _are_similar(page_node, other)),
                None,
            )
        if page_node and wrapper_node:
            yield from match_nodes(page_node, wrapper_node)


def prune(wrapper: Node, max_nodes: int) -> Node:
    """Keep the ``max_nodes`` nodes found on the most pages, to bound wrappers that never converge."""
    nodes = wrapper.nodes()
    if len(nodes) > max_nodes:
        top_nodes = set(sorted(nodes, key=lambda node: -node.pages)[:max_nodes])
        for node in top_nodes:
            node.children = [child for child in node.children if child in top_nodes]
    return wrapper


def _label_key(node: Node) -> Hashable:
    return node.tag, node.name, node.furniture


def _structure_key(node: Node) -> Hashable:
    return _label_key(node), frozenset(map(_label_key, node.children))


def _first_text_key(node: Node) -> Hashable:
    first_leaf = node
    while first_leaf.children:
        first_leaf = first_leaf.children[0]
    return _label_key(node), node if first_leaf.digest is None else first_leaf.digest


def _same_labels(left: list[Node], right: list[Node]) -> bool:
    return len(left) == len(right) and list(map(_label_key, left)) == list(
        map(_label_key, right)
    )


def _align(
    left: list[Node],
    right: list[Node],
    key_funcs: Sequence[Callable] = (_first_text_key, _structure_key, _label_key),
) -> list[tuple[Node | None, Node | None]]:
    """Align two sequences in order, matching on text first and filling the gaps by structure, then by label."""
    if _same_labels(left, right):
        return list(zip(left, right))
    if not (key_funcs and left and right):
        return [*((item, None) for item in left), *((None, item) for item in right)]
    pairs = []
    matcher = SequenceMatcher(
        None, list(map(key_funcs[0], left)), list(map(key_funcs[0], right))
    )
    for _, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        pairs += _align(
            left[left_start:left_end], right[right_start:right_end], key_funcs[1:]
        )
    return pairs


def _are_similar(first: Node, second: Node) -> bool:
    """Check for equal labels and, except for flow text, a Jaccard similarity of at least 0.5 between child labels."""
    if first.tag != second.tag or _label_key(first) != _label_key(second):
        return False
    if first.tag in FLOW_TEXT_TAGS:
        return True
    first_labels, second_labels = (
        set(map(_label_key, _flatten_groups(node.children))) for node in (first, second)
    )
    return 2 * len(first_labels & second_labels) >= len(first_labels | second_labels)


def _flatten_groups(items: list[Node]) -> list[Node]:
    return [
        member
        for item in items
        for member in (_flatten_groups(item.children) if item.tag == GROUP else (item,))
    ]


def _wrap_matching_groups(items: list[Node], other_items: list[Node]) -> list[Node]:
    """Wrap each run of ``items`` that matches a group in ``other_items`` in a group, so that the two can be aligned."""
    groups = {node.name: node.children for node in other_items if node.tag == GROUP}
    result = []
    for item in items:
        result.append(item)
        for name, members in groups.items():
            if _same_labels(tail := result[-len(members) :], members):
                result[-len(members) :] = [
                    Node(GROUP, name, children=tail, pages=tail[0].pages)
                ]
    return result


def _merge_trailing_repeat(items: list[Node]) -> bool:
    """Merge the last occurrence of a repetition into the previous one; either may already be a group."""
    for last_child in items[-2].children[-1:] if items[-2].tag == GROUP else ():
        if last_child.tag in FLOW_TEXT_TAGS and _are_similar(last_child, items[-1]):
            generalise(last_child, items.pop(), same_pages=True).repeated = True
            return True
    for width in range(1, min(_MAX_GROUP_WIDTH + 1, len(items))):
        current, current_size = _repeat_ending_at(items, len(items), width)
        previous, previous_size = _repeat_ending_at(
            items, len(items) - current_size, width
        )
        if len(previous) != width or not all(map(_are_similar, previous, current)):
            continue
        tail = items[-current_size - previous_size :]
        if not (
            any(
                item.tag in FLOW_TEXT_TAGS or item.optional or item.repeated
                for item in tail
            )
            or _are_similar_records(tail)
        ):
            continue
        all_optional = all(item.optional for item in tail)
        for previous_node, current_node in zip(previous, current):
            generalise(previous_node, current_node, same_pages=True).optional = False
        merged = (
            previous[0]
            if width == 1
            else Node(GROUP, " ".join(item.tag for item in previous), children=previous)
        )
        merged.optional, merged.repeated, merged.pages = (
            all_optional,
            True,
            previous[0].pages,
        )
        items[-len(tail) :] = [merged]
        return True
    return False


def _are_similar_records(items: list[Node]) -> bool:
    """Check whether ``items`` look like list records: two elements with multiple, identically labelled children."""
    return (
        len(items) == 2
        and len(items[0].children) > 1
        and _same_labels(items[0].children, items[1].children)
    )


def _repeat_ending_at(
    items: list[Node], end: int, width: int
) -> tuple[list[Node], int]:
    """Return the occurrence of ``width`` nodes that ends at ``end``, and the number of items it spans."""
    if end and items[end - 1].tag == GROUP and len(items[end - 1].children) == width:
        return items[end - 1].children, 1
    return items[max(0, end - width) : end], width
