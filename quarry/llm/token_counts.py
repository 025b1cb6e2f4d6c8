"""Exact token counts of texts and of all their prefixes.

Every prefix of a text has one last token: the vocabulary's only entry that ends there and
may follow the last token of what stands before it. So the number of tokens of every prefix
follows from those of shorter ones, in one walk over the text. The counts are stored with
the text, one small step per character; cutting a text to a budget or asking for the size
of any part from its start then needs no tokenizer.

For byte-level vocabularies whose words are split by the tokenizer library's own rule.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate
from operator import sub
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space with the word behind it. No tokenizer rule looks beyond the end of a word that
#: one of these four spaces follows; other white space is kept inside.
UNIT = re.compile(r"\s*\S+(?:[^\S \t\n\r]\s*\S*)*|\s+")
#: Text of these characters is split by the rule below just as the tokenizer splits it.
LETTERS, OTHERS = "a-zA-ZÀ-ÖØ-öø-ɏ", "!-/:-@\\[-`{-~–—‘’“”•…€"
PLAIN = re.compile(rf"[{LETTERS} \t\n\r0-9{OTHERS}]*")
PLAIN_WORD = re.compile(rf" ?(?:[{LETTERS}]+|[0-9]+|[{OTHERS}]+)")
#: A quote's ending, a word, one line break or tab, or else spaces with the word behind them.
_ENDING, _WORD = "'(?:[stmd]|re|ve|ll)", PLAIN_WORD.pattern[2:]
PLAIN_PARTS = re.compile(rf"{_ENDING}| ?{_WORD}|[\t\n\r](?=\S)|\s+(?:(?<! ){_ENDING}|{_WORD})?")
#: Where a space is not just one between two words.
MORE_SPACE = [" " + c for c in " \t\n\r"] + [c + " " for c in "\t\n\r"]
#: Units and pairs of tokens that a task remembers before it starts anew.
KEPT = 500_000
#: Endings that are split off a word only once they are complete.
LATE_ENDINGS = ("'re", "'ve", "'ll")


def _is_space(char: str) -> bool:
    return char.isspace() and not "\x1c" <= char <= "\x1f"


def _steps(counts: list[int], text: str) -> bytes:
    """The changes from one character to the next, given counts for all bytes of the text."""
    if not text.isascii():
        counts = [counts[end] for end in accumulate((len(c.encode()) for c in text), initial=0)]
    return array("b", map(sub, counts[1:], counts)).tobytes()


class Token(NamedTuple):
    """A token, its length, and which tokens it may follow, as far as that is known."""

    text: str
    length: int
    after: dict[str, bool]


class PrefixCounter:
    """Counts the tokens of all prefixes of a text."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.split, self.model = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model
        if tokenizer.normalizer or [p for p, _ in self.split("it's  \n 12 ab")] != ["it", "'s", "ĠĠĊ", "Ġ12", "Ġab"]:
            raise ValueError("only for byte-level tokenizers that leave the text as it is and split it at words")
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.vocabulary = frozenset(tokenizer.get_vocab(with_added_tokens=False))
        self.beginnings = {token[:n] for token in self.vocabulary for n in range(len(token) + 1)}
        #: By an ending that a token can go on from, and the next letter: the new such ending,
        #: and the tokens that end here.
        self.endings: dict[str, tuple[str, list[Token]]] = {}
        self.tokens: dict[str, Token] = {}
        self.pairs = 0
        #: The letters that stand for the bytes of a character.
        self.letters = {code: self.split(chr(code))[0][0] for code in range(0x2100) if PLAIN.fullmatch(chr(code))}
        self.parts: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _ending(self, letters: str) -> tuple[str, list[Token]]:
        """What ``endings`` has for some letters, of which the last is new."""
        if len(self.endings) > KEPT:
            self.endings.clear()
        longest = next(letters[i:] for i in range(len(letters) + 1) if letters[i:] in self.beginnings)
        tokens = [longest[i:] for i in range(len(longest)) if longest[i:] in self.vocabulary]
        if not tokens:
            raise ValueError(f"the vocabulary has no token for {letters[-1]!r}")
        found = self.endings[letters] = longest, [self.tokens.setdefault(t, Token(t, len(t), {})) for t in tokens]
        return found

    def _may_follow(self, left: str, token: Token) -> bool:
        """Whether the tokenizer cuts the two tokens' joined text into just these."""
        self.pairs += 1
        if self.pairs > KEPT:
            self.pairs = 0
            for known in self.tokens.values():
                known.after.clear()
        found = [t.value for t in self.model.tokenize(left + token.text)]
        fits = token.after[left] = found == ([left, token.text] if left else [token.text])
        return fits

    def _of_piece(self, piece: str) -> list[int]:
        """Token counts of the first 0, 1, 2, ... bytes of one piece, a letter standing for each byte."""
        last, counts, ending, endings = [""], [0], "", self.endings
        for end, letter in enumerate(piece, 1):
            ending, tokens = endings.get(ending + letter) or self._ending(ending + letter)
            for token in tokens:
                start = end - token[1]
                if (fits := token[2].get(last[start])) is None:
                    fits = self._may_follow(last[start], token)
                if fits:
                    last.append(token[0])
                    counts.append(counts[start] + 1)
                    break
        return counts

    def _of_part(self, part: str) -> bytes:
        """By how much each character changes the number of tokens, for text that starts a word or its space."""
        if PLAIN_WORD.fullmatch(part):
            return _steps(self._of_piece(part.translate(self.letters)), part)
        pieces = [p for p, _ in self.split(part)]
        counts, before, at = [0], 0, 0
        for piece in pieces:
            here = self._of_piece(piece)
            if piece in LATE_ENDINGS:  # before its last letter, the quote and the other letter are apart
                here[2] = 2
            counts += [before + n for n in here[1:]]
            before += here[-1]
        # The last space before a word belongs to the word, but to the other spaces as long
        # as the word has not begun.
        ends = [0, *accumulate(len(c.encode()) for c in part)]
        while at < len(part):
            first = at
            while at < len(part) and _is_space(part[at]):
                at += 1
            if at > first:
                spaces = "".join(pieces)[ends[first] : ends[at]]
                counts[ends[first] : ends[at] + 1] = [counts[ends[first]] + n for n in self._of_piece(spaces)]
            at += 1
        return _steps(counts, part)

    def _joined(self, parts: list[str], known: dict[str, bytes], find: Callable[[str], bytes]) -> bytes:
        """The steps of all parts, of which ``find`` gets the unknown ones."""
        steps = list(map(known.get, parts))
        if None in steps:
            for i, part in enumerate(parts):
                if steps[i] is None:
                    if (found := known.get(part)) is None:
                        found = find(part)
                        if len(part) < 100:
                            if len(known) > KEPT:
                                known.clear()
                            known[part] = found
                    steps[i] = found
        return b"".join(steps)

    def _of_plain(self, text: str) -> bytes:
        return self._joined(PLAIN_PARTS.findall(text), self.parts, self._of_part)

    def _of_word(self, word: str) -> bytes:
        return (self._of_part if word.isalpha() else self._of_plain)(" " + word)

    def _ordinary(self, text: str) -> bytes:
        """The steps of a text without special tokens."""
        if not PLAIN.fullmatch(text):
            return self._joined(UNIT.findall(text), self.parts, lambda unit: self._of_plain(unit) if PLAIN.fullmatch(unit) else self._of_part(unit))
        if any(spaces in text for spaces in MORE_SPACE) or text[:1] == " " or text[-1:] == " ":
            return self._of_plain(text)
        first, *words = text.split(" ")
        return self._of_plain(first) + self._joined(words, self.words, self._of_word)

    def steps(self, text: str) -> bytes:
        """A signed byte per character: how many tokens the text has more with it than without it."""
        if not any(s in text for s in self.special):
            return self._ordinary(text)
        parts = self.at_special.split(text)
        out = []
        for plain, special in zip(parts[::2], [*parts[1::2], ""]):
            # A special token is one token when it is complete and ordinary text before.
            steps = self._ordinary(plain + special[:-1])
            out.append(steps)
            if special:
                grown = int(np.frombuffer(steps, np.int8)[len(plain) :].sum())
                out.append(array("b", [1 - grown]).tobytes())
        return b"".join(out)


@lru_cache(maxsize=2)
def prefix_counter(tokenizer_file: str) -> PrefixCounter:
    """The counter of a tokenizer file; tasks that share a process share what it remembers."""
    return PrefixCounter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", name: str = "tokens") -> DataFrame:
    """Set column ``name``: a struct of ``n_tokens`` and ``steps``, which has the count of every prefix.

    The counts are those of the tokenizer library without begin or end tokens; a special
    token's text counts as one. Null and empty texts have 0 tokens and no steps. Every row
    is counted by itself, so repeated rows, other columns and empty tables make no
    difference. A text of any length takes time in proportion to it.
    """

    @F.pandas_udf("n_tokens long, steps binary")
    def counted(texts: pd.Series) -> pd.DataFrame:
        counter = prefix_counter(tokenizer_file)
        steps = [counter.steps(t or "") for t in texts]
        return pd.DataFrame({"n_tokens": [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps], "steps": steps})

    return docs.withColumn(name, counted(F.col(text).cast("string")))


def tokens_before(steps: Column, n_chars: Column | int) -> Column:
    """The number of tokens of a text's first ``n_chars`` characters."""

    @F.pandas_udf("long")
    def counts(stored: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(s or b"", np.int8)[: max(0, n)].sum(dtype=np.int64)) for s, n in zip(stored, ends)])

    return counts(steps, F.lit(n_chars).cast("long"))


def chars_within(steps: Column, budget: Column | int) -> Column:
    """The length of the longest prefix that has at most ``budget`` tokens, in characters."""

    @F.pandas_udf("long")
    def longest(stored: pd.Series, budgets: pd.Series) -> pd.Series:
        out = []
        for s, most in zip(stored, budgets):
            # A further character can also join tokens, so the last prefix within the budget counts.
            within = np.flatnonzero(np.cumsum(np.frombuffer(s or b"", np.int8), dtype=np.int64) <= most)
            out.append(int(within[-1]) + 1 if len(within) else 0)
        return pd.Series(out)

    return longest(steps, F.lit(budget).cast("long"))
