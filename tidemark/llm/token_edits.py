"""Token counts of edited documents, without encoding them anew.

A document is a row of pieces (matches of the tokenizer's split pattern) under a segment tree
that sums characters and tokens.  An edit finds its place through the tree, splits the changed
text with some context on either side again, and stops where the new pieces fall in with the old
ones.  Only the sums above the touched leaves change.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame

from tidemark.llm.byte_bpe import BytePairs, read_ranks

#: Pieces of a leaf when a tree is built, and at most before it is built anew.
LEAF, FULL = 64, 4096
#: A match depends on its own characters and this many after it.
AHEAD = 3
#: Characters by which the text is read on until old and new pieces meet.
READ_ON = 256
#: Texts whose new pieces are encoded together: this many, of this many characters in all.  A longer
#: text is taken alone.
TEXTS, CHARS = 128, 1 << 20


class PieceTree:
    """Pieces of one text with their token counts, in leaves under a tree of sums."""

    def __init__(self, pieces: list[str], codec: BytePairs) -> None:
        self.codec, self.encoded = codec, 0
        self._build(pieces)

    def _build(self, pieces: list[str]) -> None:
        self.codec.learn(pieces)
        self.leaves = [pieces[i:i + LEAF] for i in range(0, len(pieces), LEAF)] or [[]]
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        for i, leaf in enumerate(self.leaves):
            self.chars[self.width + i], self.tokens[self.width + i] = self._sums(leaf)
        for k in range(self.width - 1, 0, -1):
            self._add_up(k)

    def _sums(self, leaf: list[str]) -> tuple[int, int]:
        return sum(map(len, leaf)), sum(map(len, map(self.codec.pieces.__getitem__, leaf))) // 4

    def _add_up(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    def _put(self, i: int, leaf: list[str]) -> None:
        self.leaves[i], k = leaf, self.width + i
        self.codec.learn(leaf)
        self.chars[k], self.tokens[k] = self._sums(leaf)
        while k > 1:
            k >>= 1
            self._add_up(k)

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def text(self) -> str:
        return "".join(piece for leaf in self.leaves for piece in leaf)

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where the leaf starts."""
        k, start = 1, 0
        while k < self.width:
            k *= 2
            if at >= start + self.chars[k] and self.chars[k + 1]:
                start += self.chars[k]
                k += 1
        return k - self.width, start

    def edit(self, at: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters at ``at``; places beyond the text count as its end."""
        at = min(max(at, 0), self.chars[1])
        end = min(at + max(removed, 0), self.chars[1])
        first, begin = self._find(max(at - AHEAD, 0))
        head = 0  # pieces of the first leaf that end too early for the edit to touch them
        for piece in self.leaves[first]:
            if begin + len(piece) + AHEAD > at:
                break
            begin += len(piece)
            head += 1
        old, ends, last, reach = [], [], first, begin
        more = self.leaves[first][head:]
        while True:
            for piece in more:
                reach += len(piece)
                old.append(piece)
                ends.append(reach)
            complete = last + 1 == len(self.leaves)
            if complete or reach >= end + READ_ON:
                text = "".join(old)
                changed = text[:at - begin] + inserted + text[end - begin:]
                # Characters after the edit have moved; this much back gives their old place.
                moved = begin - len(inserted) + (end - at)
                later = {e - moved: i + 1 for i, e in enumerate(ends) if e >= end}
                found = self._until_they_meet(changed, at - begin + len(inserted), later, complete)
                if found:
                    break
            last += 1
            more = self.leaves[last]
        new, passed = found
        whole = self.leaves[first][:head] + new + old[passed:]
        for i in range(first + 1, last + 1):
            self._put(i, [])
        self._put(first, whole)
        if len(whole) > FULL:
            self._build([piece for leaf in self.leaves for piece in leaf])

    def _until_they_meet(self, text: str, changed_to: int, later: dict[int, int],
                         complete: bool) -> tuple[list[str], int] | None:
        """Pieces of ``text`` up to the first old boundary after the change, and how many old
        pieces they stand for; None if the text has to be read on."""
        new: list[str] = []
        for match in self.codec.matches(text):
            if not complete and match.end() + AHEAD > len(text):
                return None  # what follows could still change this match
            new.append(match.group())
            if match.end() >= changed_to and match.end() in later:
                self.encoded += match.end()
                return new, later[match.end()]
        self.encoded += len(text)
        return (new, max(later.values(), default=0)) if complete else None


def _portions(texts: list[str]) -> Iterator[slice]:
    """Rows whose texts are encoded together."""
    start = chars = 0
    for i, text in enumerate(texts):
        if i > start and (i - start == TEXTS or chars + len(text) > CHARS):
            yield slice(start, i)
            start, chars = i, 0
        chars += len(text)
    if texts:
        yield slice(start, len(texts))


_LOADED: dict[str, BytePairs] = {}


def count_edited(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, n_tokens_before, n_tokens, n_chars, n_encoded) for rows (doc_id, text, edits).

    ``edits`` is an array of structs (at, removed, inserted), applied in order, each to the text
    that the ones before it left; places count characters from 0.  n_tokens is the count of the
    edited text, n_chars its length, and n_encoded how many characters the edits caused to be
    encoded.  A null text counts as empty, null edits as none, null fields as 0 or empty.  One row
    per input row, repeated rows and null ids included; other columns are not read.  No shuffle;
    a worker holds one document's tree.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if rank_file not in _LOADED:
            _LOADED[rank_file] = BytePairs(read_ranks(rank_file))
        codec = _LOADED[rank_file]
        for batch in batches:
            texts, rows = [text or "" for text in batch["text"]], []
            for some in _portions(texts):
                split = [codec.split(text) for text in texts[some]]
                codec.learn(chain.from_iterable(split))  # many at once
                for pieces, edits in zip(split, batch["edits"].iloc[some]):
                    tree = PieceTree(pieces, codec)
                    before = tree.n_tokens
                    for e in () if edits is None else edits:
                        tree.edit(int(e["at"] or 0), int(e["removed"] or 0), e["inserted"] or "")
                    rows.append((before, tree.n_tokens, tree.chars[1], tree.encoded))
            yield pd.DataFrame(rows, columns=["n_tokens_before", "n_tokens", "n_chars", "n_encoded"]).assign(
                doc_id=batch["doc_id"].astype("Int64"))

    return docs.select("doc_id", "text", "edits").mapInPandas(
        run, "doc_id long, n_tokens_before long, n_tokens long, n_chars long, n_encoded long")
