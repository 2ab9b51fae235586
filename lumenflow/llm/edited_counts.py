"""Token counts that follow edits.

Each document keeps a tree over its pre-tokens, the pieces of text that the tokenizer splits before it merges. The leaves hold
characters and tokens of one pre-token, every node above the sums of its two children. An edit is
found by descending the character sums. Only the text that it touches is split and encoded again, with as much
context on both sides as can change the split, and the sums above it are updated.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the ranks file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_PRETOKENS = 32
CACHED_PRETOKENS = 300_000
COUNT_SCHEMA = "doc_id long, tokens_before long, tokens_after long, edits int, reencoded_chars long"


def default_ranks() -> str:
    """The ranks file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


class TokenCounter(dict):
    """Tokens by pre-token, remembered up to a bounded number."""

    def __init__(self, ranks_file: str):
        super().__init__()
        with open(ranks_file, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(PATTERN).findall

    def __missing__(self, pretoken: str) -> int:
        if len(self) >= CACHED_PRETOKENS:
            self.clear()
        count = self[pretoken] = len(self.encoding.encode_ordinary(pretoken))
        return count


class TokenTree:
    """Leaves are runs of consecutive pre-tokens; a binary tree above them sums characters and tokens."""

    def __init__(self, text: str, counter: TokenCounter):
        self.counter = counter
        self.reencoded = 0
        pretokens = counter.split(text)
        self._build([pretokens[i:i + LEAF_PRETOKENS] for i in range(0, len(pretokens), LEAF_PRETOKENS)] or [[]])

    def _build(self, leaves: list[list[str]]) -> None:
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        self.leaves = leaves + [[] for _ in range(self.width - len(leaves))]
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        for i, leaf in enumerate(self.leaves):
            self.chars[self.width + i] = sum(map(len, leaf))
            self.tokens[self.width + i] = sum(map(self.counter.__getitem__, leaf))
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def text(self) -> str:
        return "".join(p for leaf in self.leaves for p in leaf)

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf begins."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def edit(self, start: int, length: int, new: str) -> None:
        """Replace ``length`` characters from ``start`` by ``new``; places beyond the text count as its end."""
        size = self.chars[1]
        start = min(max(start, 0), size)
        end = min(start + max(length, 0), size)
        first, at = self._leaf_at(max(0, min(start, size) - 1))
        last, _ = self._leaf_at(min(end, max(0, size - 1)))
        # White space and contractions reach over their borders: take in the leaf before, and leaves
        # behind until one pre-token ends where it ended before.
        while first > 0 and (not self.leaves[first] or first == last or self.leaves[first][0].isspace()):
            first -= 1
            at -= self.chars[self.width + first]
            if self.leaves[first] and not self.leaves[first][-1].isspace():
                break
        before = "".join(p for leaf in self.leaves[first:last + 1] for p in leaf)
        text = before[:start - at] + new + before[end - at:]
        while True:
            following = next((i for i in range(last + 1, self.width) if self.leaves[i]), None)
            pretokens = self.counter.split(text)
            if following is None:
                break
            # The split is the same with and without what follows once it keeps the border and the next pre-token.
            ahead = "".join(self.leaves[following])
            joined = self.counter.split(text + ahead)
            if joined == pretokens + self.leaves[following]:
                break
            text += ahead
            last = following
        self.reencoded += len(text)
        if len(pretokens) > 8 * LEAF_PRETOKENS * (last - first + 1):
            # A long insertion: deal its pre-tokens out over new leaves.
            fresh = [pretokens[i:i + LEAF_PRETOKENS] for i in range(0, len(pretokens), LEAF_PRETOKENS)]
            self._build([leaf for leaf in self.leaves[:first] + fresh + self.leaves[last + 1:] if leaf] or [[]])
            return
        share = -(-len(pretokens) // (last - first + 1)) or 1
        changed = set()
        for i in range(first, last + 1):
            leaf = pretokens[(i - first) * share:(i - first + 1) * share]
            self.leaves[i] = leaf
            self.chars[self.width + i] = sum(map(len, leaf))
            self.tokens[self.width + i] = sum(map(self.counter.__getitem__, leaf))
            changed.add((self.width + i) // 2)
        while changed - {0}:
            for node in changed:
                self._sum(node)
            changed = {node // 2 for node in changed} - {0}


def count_edited_tokens(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, tokens_before, tokens_after, edits, reencoded_chars) for every document.

    Column ``edits`` of ``docs`` is an array of structs (start, length, text): replace ``length`` characters from
    ``start`` by ``text``, counted in the text that the edits before it have left. A missing text counts as empty, a
    missing replacement as a deletion, and documents without edits keep their count. Rows are handled one by one; further
    columns are ignored.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(ranks_file)
        for batch in batches:
            rows = []
            for doc_id, text, changes in batch[["doc_id", "text", "edits"]].itertuples(index=False):
                tree = TokenTree(text or "", counter)
                before = tree.total
                changes = [] if changes is None else changes
                for change in changes:
                    tree.edit(change["start"], change["length"], change["text"] or "")
                rows.append((doc_id, before, tree.total, len(changes), tree.reencoded))
            yield pd.DataFrame(rows, columns=["doc_id", "tokens_before", "tokens_after", "edits", "reencoded_chars"])

    return docs.select(F.col("doc_id").cast("long"), "text", "edits").mapInPandas(count, COUNT_SCHEMA)
