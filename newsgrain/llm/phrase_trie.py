"""A double-array trie over phrases of word keys, searched from all text positions at once.

A word is spelled by the bytes of its number among the phrases' words, so a state has at
most 256 successors. State s goes to slot base[s] ^ byte, and check tells whether that
slot belongs to s. States that spell a whole phrase hold its place in the phrase list.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Random places tried for the states of one size before the arrays grow.
TRIES = 50


@dataclass
class PhraseTrie:
    """What tasks need to find and count phrases; phrases holds word keys, 0 after a phrase's end."""

    phrases: np.ndarray
    words: np.ndarray
    base: np.ndarray
    check: np.ndarray
    accepts: np.ndarray

    def digits(self) -> int:
        return max(1, (max(len(self.words) - 1, 1).bit_length() + 7) // 8)

    def counts(self, keys: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """How often each phrase occurs. keys: the words in text order; piece: a phrase stays in one."""
        at = np.arange(len(keys))
        return self.window_counts(windows(keys, piece, at, self.phrases.shape[1]), np.ones(len(keys), np.int64))

    def window_counts(self, found: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each phrase begins a window. found: one row of word keys for each; times: how often it occurs."""
        total = np.zeros(len(self.phrases), np.int64)
        if not len(self.phrases) or not len(found):
            return total
        at, state = np.arange(len(found)), np.zeros(len(found), np.int32)
        for length in range(self.phrases.shape[1]):
            key = found[at, length]
            number = np.searchsorted(self.words, key)
            number[number == len(self.words)] = 0
            known = self.words[number] == key
            at, state, spelled = at[known], state[known], number[known]
            for digit in reversed(range(self.digits())):
                target = self.base[state] ^ (spelled >> 8 * digit & 255)
                goes_on = self.check[target] == state
                at, state, spelled = at[goes_on], target[goes_on], spelled[goes_on]
            phrase = self.accepts[state]
            ends = phrase >= 0
            # Sums of floats are exact here: counts stay far below 2 ** 53.
            total += np.bincount(phrase[ends], times[at[ends]], len(total)).astype(np.int64)
        return total


def windows(keys: np.ndarray, piece: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The `length` words from each place in `at`, one row for each; 0 beyond the end of its piece."""
    out = np.zeros((len(at), length), np.uint64)
    for i in range(length):
        inside = np.flatnonzero(at + i < len(keys))
        inside = inside[piece[at[inside] + i] == piece[at[inside]]]
        out[inside, i] = keys[at[inside] + i]
    return out


def phrase_trie(phrases: np.ndarray) -> PhraseTrie:
    """Build the trie. phrases: one row of unsigned 64-bit word keys for each different phrase."""
    words = np.unique(phrases[phrases > 0])
    trie = PhraseTrie(phrases, words, *(np.zeros(1, np.int32),) * 3)
    number = np.searchsorted(words, phrases)
    node = np.zeros(len(phrases), np.int64)
    ends = np.zeros(len(phrases), np.int64)
    parents, symbols, made = [], [], 1
    for length in range(phrases.shape[1]):
        longer = np.flatnonzero(phrases[:, length] > 0)
        for digit in reversed(range(trie.digits())):
            symbol = number[longer, length] >> 8 * digit & 255
            edges, child = np.unique(node[longer] << 8 | symbol, return_inverse=True)
            parents.append(edges >> 8)
            symbols.append(edges & 255)
            node[longer] = made + child
            made += len(edges)
        ends[longer] = node[longer]
    if made == 1:
        return trie
    parent, symbol = np.concatenate(parents), np.concatenate(symbols)
    base, slot, slots = _places(parent, symbol, made)
    trie.base, trie.check = np.zeros(slots, np.int32), np.full(slots, -1, np.int32)
    trie.accepts = np.full(slots, -1, np.int32)
    trie.base[slot] = base
    trie.check[slot[1:]] = slot[parent]
    trie.accepts[slot[ends]] = np.arange(len(phrases))
    return trie


def _places(parent: np.ndarray, symbol: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(base, slot) of every node, and the number of slots. Edge i leads to node i + 1.

    States with many successors choose first. All states of about one size try random
    places at once, and those that meet no one else's successors stay.
    """
    random = np.random.default_rng(1)
    order = np.argsort(parent, kind="stable")
    first = np.flatnonzero(np.diff(parent[order], prepend=-1))
    sizes = np.diff(first, append=len(order))
    used = np.zeros((3 * len(order) // 512 + 1) * 256, bool)
    used[0] = True
    base, slot = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
    for bits in range(8, -1, -1):
        rows, tries = np.flatnonzero(sizes >> bits == 1), 0
        while len(rows):
            if tries == TRIES:
                used = np.append(used, np.zeros((2 * int(sizes[rows].sum()) // 256 + 1) * 256, bool))
                tries = 0
            tries += 1
            size = sizes[rows]
            start = np.cumsum(size) - size
            edge = order[np.arange(int(size.sum())) + np.repeat(first[rows] - start, size)]
            chosen = random.integers(0, len(used), len(rows))
            target = np.repeat(chosen, size) ^ symbol[edge]
            row = np.repeat(np.arange(len(rows)), size)
            owner = np.zeros(len(used), np.int32)
            owner[target] = row
            fits = ~np.logical_or.reduceat(used[target] | (owner[target] != row), start)
            stays = fits[row]
            used[target[stays]] = True
            slot[edge[stays] + 1] = target[stays]
            base[parent[order[first[rows[fits]]]]] = chosen[fits]
            rows = rows[~fits]
    return base, slot, len(used)
