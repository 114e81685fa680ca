"""A trie over word ids that counts phrases in limited memory.

The trie is shallow: phrases lie in hash containers, and only a container that has
grown too large bursts into a node, which deals its phrases to further containers
by their next word. When memory is short, the largest subtrees are cut off and leave
as sorted runs of phrases with their counts.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelcat.llm.arrow_text import mix, word_hashes

WORD_BITS = 21
LONGEST = 3
SHIFTS = [WORD_BITS * (LONGEST - 1 - depth) for depth in range(LONGEST)]
FANOUT = 256
BURST = 1 << 15
# A trie that knows more words forgets them; their ids must fit in WORD_BITS
MOST_WORDS = 1 << 19


class _Container(Counter):
    """The counts of phrases, each of which is one number made of its word ids."""

    def add(self, phrases: np.ndarray) -> None:
        self.update(phrases.tolist())

    def items_below(self) -> tuple[np.ndarray, np.ndarray]:
        return np.fromiter(self.keys(), np.int64, len(self)), np.fromiter(self.values(), np.int64, len(self))


class _Node:
    """Deals phrases to ``FANOUT`` children by the id of the word at its depth."""

    def __init__(self, depth: int):
        self.depth, self.children = depth, [_Container() for _ in range(FANOUT)]

    def _dealt(self, phrases: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each child that gets phrases, and their positions."""
        child = (phrases >> SHIFTS[self.depth] & (FANOUT - 1)).astype(np.uint8)
        order, ends = np.argsort(child, kind="stable"), np.cumsum(np.bincount(child, minlength=FANOUT))
        for number in np.unique(child).tolist():
            yield number, order[ends[number - 1] if number else 0 : ends[number]]

    def add(self, phrases: np.ndarray) -> None:
        for number, positions in self._dealt(phrases):
            child = self.children[number]
            child.add(phrases[positions])
            if isinstance(child, _Container) and len(child) > BURST and self.depth + 1 < LONGEST:
                self.children[number] = self._burst(child)

    def _burst(self, container: _Container) -> "_Node":
        node, (phrases, counts) = _Node(self.depth + 1), container.items_below()
        for number, positions in node._dealt(phrases):
            node.children[number] = _Container(dict(zip(phrases[positions].tolist(), counts[positions].tolist(), strict=True)))
        return node

    def __len__(self) -> int:
        return sum(map(len, self.children))

    def items_below(self) -> tuple[np.ndarray, np.ndarray]:
        found = [child.items_below() for child in self.children]
        return np.concatenate([phrases for phrases, _ in found]), np.concatenate([counts for _, counts in found])


class PhraseTrie:
    """Counts phrases of one to ``LONGEST`` words."""

    def __init__(self):
        self.ids: dict[str, int] = {}
        self.root = _Node(0)

    def add(self, codes: np.ndarray, words: list[str | None], texts: np.ndarray) -> None:
        """Count the phrases in a row of words, ``words[codes]``; none runs across a null word or from one text into another."""
        ids = np.array([0 if word is None else self.ids.setdefault(word, len(self.ids) + 1) for word in words], np.int64)[codes]
        phrases = ids << SHIFTS[0]
        longer, counted = ids > 0, [phrases[ids > 0]]
        for step in range(1, min(LONGEST, len(ids))):
            longer = longer[:-1] & (ids[step:] > 0) & (texts[step:] == texts[:-step])
            phrases = phrases[:-1] | ids[step:] << SHIFTS[step]
            counted.append(phrases[longer])
        self.root.add(np.concatenate(counted))

    def __len__(self) -> int:
        return len(self.root)

    def spill(self) -> Iterator[pa.Table]:
        """Cut off the largest subtrees, until half of the trie is left; all of them if it knows too many words."""
        if len(self.ids) > MOST_WORDS:
            yield from self.finish()
        elif len(self):
            sizes = np.array(list(map(len, self.root.children)))
            largest = np.argsort(-sizes)
            yield self._run(largest[: 1 + int(np.searchsorted(np.cumsum(sizes[largest]), len(self) // 2))].tolist())

    def finish(self) -> Iterator[pa.Table]:
        """All that the trie still holds; it is empty afterwards."""
        if len(self.root):
            yield self._run(range(FANOUT))
        self.ids.clear()

    def _run(self, children) -> pa.Table:
        """A run of the phrases below some children of the root, in the order of their texts, with their count ``n``.

        ``prefix`` is a hash of the first two words of each, the same in every trie.
        """
        found = [self.root.children[number].items_below() for number in children]
        for number in children:
            self.root.children[number] = _Container()
        phrases, counts = (np.concatenate(column) for column in zip(*found, strict=True))
        words = pa.array(list(self.ids), pa.string())
        order = pc.array_sort_indices(words)
        rank = np.zeros(len(words) + 1, np.int64)
        rank[order.to_numpy() + 1] = np.arange(1, len(words) + 1)
        words, hashes = words.take(order), np.concatenate([np.zeros(1, np.uint64), word_hashes(words.take(order))])
        by_depth = [rank[phrases >> shift & ((1 << WORD_BITS) - 1)] for shift in SHIFTS]
        ordered = np.argsort(sum(ranks << shift for ranks, shift in zip(by_depth, SHIFTS, strict=True)))
        by_depth = [ranks[ordered] for ranks in by_depth]
        texts = pc.binary_join_element_wise(*(words.take(pa.array(ranks - 1, mask=ranks == 0)) for ranks in by_depth), " ", null_handling="skip")
        run = pa.table({"phrase": texts, "n": counts[ordered], "prefix": mix(hashes[by_depth[0]] * np.uint64(3) + hashes[by_depth[1]])})
        # A character below the space comes before the end of a word
        return run.sort_by("phrase") if pc.any(pc.match_substring_regex(words, "[\x00-\x1f]")).as_py() else run
