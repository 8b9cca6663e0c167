"""Deep-shallow sorting of byte strings with long common prefixes.

A multikey quicksort orders the strings by their first bytes.  Strings that still
agree at a shallow depth probably agree much further, and looking at their bytes
one by one would be slow.  They go into a blind trie, which keeps only the depths at which
strings part: an insertion walks down without comparing, and then compares once.
"""

from __future__ import annotations


def common_prefix(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` have in common from the start."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def common_suffix(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` have in common at the end."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[len(a) - n :], "little") ^ int.from_bytes(b[len(b) - n :], "little")
    return n - (differing.bit_length() + 7) // 8


def _byte(text: bytes, at: int) -> int:
    return text[at] if at < len(text) else -1


class _Fork:
    """Strings that agree up to ``depth`` and part there; ``ways`` leads by the next byte to a fork or a string's number."""

    __slots__ = ("depth", "ways")

    def __init__(self, depth: int, ways: dict[int, _Fork | list[int]]):
        self.depth, self.ways = depth, ways


def _some_leaf(node: _Fork | list[int]) -> list[int]:
    while isinstance(node, _Fork):
        node = next(iter(node.ways.values()))
    return node


def _blind_trie(strings: list[bytes], numbers: list[int]) -> list[int]:
    """``numbers`` in the order of their strings, equal strings as given."""
    top: _Fork | list[int] = [numbers[0]]
    for number in numbers[1:]:
        text, node = strings[number], top
        while isinstance(node, _Fork):
            node = node.ways.get(_byte(text, node.depth)) or next(iter(node.ways.values()))
        other = strings[node[0]]
        agree = common_prefix(text, other)
        if agree == len(text) == len(other):
            node.append(number)
            continue
        above, node = None, top
        while isinstance(node, _Fork) and node.depth < agree:
            above, node = node, node.ways[_byte(text, node.depth)]
        if isinstance(node, _Fork) and node.depth == agree:
            node.ways[_byte(text, agree)] = [number]
            continue
        fork = _Fork(agree, {_byte(strings[_some_leaf(node)[0]], agree): node, _byte(text, agree): [number]})
        if above is None:
            top = fork
        else:
            above.ways[_byte(text, above.depth)] = fork
    order, waiting = [], [top]
    while waiting:
        node = waiting.pop()
        if isinstance(node, _Fork):
            waiting.extend(node.ways[b] for b in sorted(node.ways, reverse=True))
        else:
            order.extend(node)
    return order


def deep_shallow_sort(strings: list[bytes], shallow: int = 48) -> list[int]:
    """The numbers of ``strings`` in ascending order; equal strings stay in the given order."""
    order, waiting = [], [(list(range(len(strings))), 0)]
    while waiting:
        numbers, depth = waiting.pop()
        if len(numbers) < 2:
            order.extend(numbers)
        elif depth >= shallow:
            order.extend(_blind_trie(strings, numbers))
        else:
            pivot = _byte(strings[numbers[len(numbers) // 2]], depth)
            parts: tuple[list[int], list[int], list[int]] = ([], [], [])
            for number in numbers:
                byte = _byte(strings[number], depth)
                parts[(byte > pivot) - (byte < pivot) + 1].append(number)
            waiting.append((parts[2], depth))
            waiting.append((parts[1], depth + 1 if pivot >= 0 else shallow))
            waiting.append((parts[0], depth))
    return order
