"""Compressed prefix tree used by each task to run a similarity join on its partition of the n-gram sets.

N-grams are numbered in global order, and each set is stored as an integer bitset. Sets with a common prefix share a
path, and non-branching paths collapse into one edge, so a probe computes its overlap with a common prefix only once.
"""

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import reduce
from operator import or_


@dataclass(frozen=True, slots=True)
class Member:
    """An n-gram set representing one or more `documents`. `size` also counts n-grams unique to this set."""

    node: int
    documents: int
    size: int
    bits: int


@dataclass(slots=True)
class Node:
    """A subtree covering the members in [`first`, `stop`), whose common prefix ends with the n-grams in `edge`.

    The first `ending` members terminate at this node. `below` is the union of the other members' remaining n-grams.
    """

    first: int
    stop: int
    ending: int
    edge: int
    below: int
    below_count: int
    least_left: int
    most_left: int
    least_size: int
    greatest_size: int
    children: list["Node"] = field(default_factory=list)


class PrefixTree:
    """A prefix tree of n-gram sets. `members` is in tree order, so each subtree is a contiguous index range."""

    def __init__(self, members: Sequence[Member]):
        self.members = list(members)
        self._top: list[Node] = []
        queue = deque([(self._top, members, 0, 0)] if members else [])
        while queue:
            siblings, node_members, offset, start_bit = queue.popleft()
            path_bits = node_members[0].bits
            diff_bits = reduce(
                or_, (member.bits ^ path_bits for member in node_members)
            )
            end_bit = (
                _lowest_set_bit(diff_bits) if diff_bits else path_bits.bit_length()
            )
            branches = defaultdict(list)
            for member in node_members:
                branches[_lowest_set_bit(member.bits >> end_bit)].append(member)
            terminal_members = branches.pop(_lowest_set_bit(0), [])
            self.members[offset : offset + len(terminal_members)] = terminal_members
            suffix_bits = (
                reduce(or_, (member.bits for member in node_members))
                >> end_bit
                << end_bit
            )
            suffix_lengths = [
                (member.bits >> end_bit).bit_count() for member in node_members
            ]
            sizes = [member.size for member in node_members]
            edge_bits = path_bits & ((1 << end_bit) - (1 << start_bit))
            bounds = min(suffix_lengths), max(suffix_lengths), min(sizes), max(sizes)
            node = Node(
                offset,
                offset + len(node_members),
                len(terminal_members),
                edge_bits,
                suffix_bits,
                suffix_bits.bit_count(),
                *bounds
            )
            siblings.append(node)
            offset += len(terminal_members)
            for branch in branches.values():
                queue.append((node.children, branch, offset, end_bit))
                offset += len(branch)

    def partners(
        self, probe: Member, threshold: Fraction, owned: int, before: int
    ) -> Iterator[range]:
        """Yield index ranges of members whose Jaccard similarity with `probe` is at least `threshold`.

        Only indices below `before` are considered. A node's suffix lengths give lower and upper bounds on the
        overlap, so a subtree is pruned or accepted in full as soon as the bounds allow. A subtree is also pruned when
        the first common n-gram is not in the `owned` bitmask, because another task finds those pairs.
        """
        # overlap / (a + b - overlap) >= p / q is equivalent to overlap * (p + q) >= p * (a + b).
        p = threshold.numerator
        p_plus_q = threshold.numerator + threshold.denominator
        stack = [(self._top, 0)]
        while stack:
            nodes, prefix_overlap = stack.pop()
            for node in nodes:
                if node.first >= before:
                    break
                common_bits = probe.bits & node.edge
                if (
                    common_bits
                    and not prefix_overlap
                    and not common_bits & -common_bits & owned
                ):
                    continue
                overlap = prefix_overlap + common_bits.bit_count()
                suffix_matches = (probe.bits & node.below).bit_count()
                if (overlap + min(suffix_matches, node.most_left)) * p_plus_q < p * (
                    probe.size + node.least_size
                ):
                    continue
                min_overlap = overlap + max(
                    0, node.least_left - (node.below_count - suffix_matches)
                )
                if overlap and min_overlap * p_plus_q >= p * (
                    probe.size + node.greatest_size
                ):
                    yield range(node.first, min(node.stop, before))
                    continue
                for index in range(node.first, min(node.first + node.ending, before)):
                    if overlap * p_plus_q >= p * (
                        probe.size + self.members[index].size
                    ):
                        yield range(index, index + 1)
                stack.append((node.children, overlap))


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
