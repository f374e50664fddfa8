"""An adaptive radix tree over byte keys.

A node starts with room for 4 children and is laid out anew for 16, 48 and 256 as it
fills up. Bytes that all keys below a node share are kept in the node itself
(path compression), so there are never more nodes than twice the keys.
"""

from __future__ import annotations

from collections.abc import Iterator


class Listed:
    """Up to 4 or 16 children beside a sorted list of their bytes."""

    __slots__ = ("room", "bytes", "nodes")

    def __init__(self, room: int = 4):
        self.room, self.bytes, self.nodes = room, bytearray(), []

    def get(self, byte: int):
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node):
        """Set a child; returns the layout that holds it, which is another one if this is full."""
        at = self.bytes.find(byte)
        if at >= 0:
            self.nodes[at] = node
            return self
        if len(self.nodes) == self.room:
            return _moved(self, Listed(16) if self.room == 4 else Indexed()).put(byte, node)
        at = sum(b < byte for b in self.bytes)
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def items(self) -> Iterator[tuple]:
        return zip(self.bytes, self.nodes)


class Indexed:
    """Up to 48 children behind a table that gives each byte's place."""

    __slots__ = ("place", "nodes")

    def __init__(self):
        self.place, self.nodes = bytearray([255]) * 256, []

    def get(self, byte: int):
        at = self.place[byte]
        return self.nodes[at] if at < 255 else None

    def put(self, byte: int, node):
        at = self.place[byte]
        if at < 255:
            self.nodes[at] = node
        elif len(self.nodes) == 48:
            return _moved(self, Direct()).put(byte, node)
        else:
            self.place[byte] = len(self.nodes)
            self.nodes.append(node)
        return self

    def items(self) -> Iterator[tuple]:
        return ((byte, self.nodes[at]) for byte, at in enumerate(self.place) if at < 255)


class Direct:
    """A place for each of 256 children."""

    __slots__ = ("nodes",)

    def __init__(self):
        self.nodes = [None] * 256

    def get(self, byte: int):
        return self.nodes[byte]

    def put(self, byte: int, node):
        self.nodes[byte] = node
        return self

    def items(self) -> Iterator[tuple]:
        return ((byte, node) for byte, node in enumerate(self.nodes) if node is not None)


def _moved(old, new):
    for byte, node in old.items():
        new = new.put(byte, node)
    return new


class Node:
    """The bytes ``key[start:end]`` of any key below, the value of a key that ends here, and children."""

    __slots__ = ("key", "start", "end", "value", "children")

    def __init__(self, key: bytes, start: int, end: int, value=None, children=None):
        self.key, self.start, self.end, self.value, self.children = key, start, end, value, children


class RadixTree:
    """Values by byte keys, visited in the order of the keys."""

    def __init__(self):
        self.root = Node(b"", 0, 0)

    def insert(self, key: bytes, value) -> None:
        """Add a key, or replace the value of a key that is there already."""
        above, node = None, self.root
        while True:
            same = _shared(key, node.key, node.start, node.end)
            if same < node.end:
                # The key leaves in the middle of the node's bytes: a new node above takes their start.
                upper = Node(node.key, node.start, same, children=Listed().put(node.key[same], node))
                above.children = above.children.put(node.key[node.start], upper)
                node.start, node = same, upper
            if same == len(key):
                node.value = value
                return
            children = node.children or Listed()
            below = children.get(key[same])
            if below is None:
                node.children = children.put(key[same], Node(key, same, len(key), value))
                return
            above, node = node, below

    def bottom_up(self) -> Iterator[Node]:
        """All nodes, children before their parents, in the order of the keys."""
        stack = [(self.root, False)]
        while stack:
            node, done = stack.pop()
            if done or node.children is None:
                yield node
            else:
                stack.append((node, True))
                stack.extend((below, False) for _, below in reversed(list(node.children.items())))


def _shared(key: bytes, other: bytes, start: int, end: int) -> int:
    """Where ``key`` and ``other`` part between ``start`` and ``end``."""
    end = min(end, len(key))
    if key[start:end] == other[start:end]:
        return end
    while key[start] == other[start]:
        start += 1
    return start
