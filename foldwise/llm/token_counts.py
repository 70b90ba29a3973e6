"""Token counts from a subword vocabulary compiled into a finite-state transducer.

A byte-pair vocabulary tokenizes from left to right with bounded memory: the last
token of a prefix is the one vocabulary entry that ends there and may follow the
last token before it. The places where an unfinished vocabulary entry could still
begin, each with its last token and its token count, are therefore a complete
state. Reading a character leads to the next state and changes the number of
tokens by a fixed amount, which annotates the transition.

States are compiled when a text first reaches them and kept up to a bound, so
memory stays fixed whatever the texts hold. Texts are read in chunks. A chunk's
state map says what it does to any state it may start in; maps are composed in a
scan that yields the count of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.common import texts

UNKNOWN, NEVER = "", float("-inf")
#: No vocabulary entry has a space after another character, so a token never crosses such a place.
UNIT, WORD_START = re.compile(r" *[^ ]+| +"), re.compile(r"[^ ] ")


class ChunkMap(NamedTuple):
    """What a chunk does: ``head`` still depends on the state before it, the rest doesn't.

    Without a word start the whole chunk is head and ``state`` is None. Otherwise
    ``count`` tokens follow the head and ``state`` is the one reached at the end.
    """

    head: str
    count: int
    state: int | None


class TokenTransducer:
    """Counts the tokens that sentencepiece gives for a byte-pair model with byte fallback."""

    def __init__(self, model_file: str, most_states: int = 300_000, chunk_chars: int = 65_536):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        self.score = {model.id_to_piece(i).replace("▁", " "): model.get_score(i) for i in ids}
        if any(" " in piece.lstrip(" ") for piece in self.score):
            raise ValueError("the vocabulary has tokens that run over a word start")
        self.partial = {piece[:k] for piece in self.score for k in range(1, len(piece))}
        self.most_states, self.chunk_chars = most_states, chunk_chars
        self.follows: dict[tuple[str, str], bool] = {}
        self._forget()

    def _forget(self) -> None:
        """Drop what was compiled; only the state at the start of a word remains, as number 0."""
        start = (("", UNKNOWN, 0),)
        self.states, self.numbers = [start], {start: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]
        self.units: dict[str, int] = {}

    def merged(self, text: str) -> list[str]:
        """Tokens by repeated merging of the best-scored neighbours, the leftmost of equals first."""
        parts, score = list(text), self.score.get
        gains = [score(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
        while gains and (best := max(gains)) > NEVER:
            i = gains.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del gains[i]
            if i:
                gains[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(gains):
                gains[i] = score(parts[i] + parts[i + 1], NEVER)
        return parts

    def may_follow(self, last: str, token: str) -> bool:
        pair = last, token
        if (known := self.follows.get(pair)) is None:
            if len(self.follows) > 4 * self.most_states:
                self.follows.clear()
            known = self.follows[pair] = self.merged(last + token) == [x for x in pair if x]
        return known

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        """The next state and the change in the number of tokens."""
        found, opened = None, []
        for begun, last, count in self.states[state]:
            token = begun + char
            if found is None and token in self.score and self.may_follow(last, token):
                found = token, count + 1
            if token in self.partial:
                opened.append((token, last, count))
        last, change = found or (UNKNOWN, len(char.encode("utf-8", "replace")))
        key = (("", last, 0), *((begun, before, count - change) for begun, before, count in opened))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
        move = self.moves[state][char] = self.numbers[key], change
        return move

    def run(self, state: int, text: str) -> tuple[int, int]:
        """The state after ``text`` and the tokens it adds."""
        total, moves = 0, self.moves
        for char in text:
            state, change = moves[state].get(char) or self._compile(state, char)
            total += change
        return state, total

    def _unit(self, unit: str) -> int:
        count = self.units.get(unit)
        if count is None:
            count = self.units[unit] = self.run(0, unit)[1]
        return count

    def chunk_map(self, chunk: str) -> ChunkMap:
        start = WORD_START.search(chunk)
        if not start:
            return ChunkMap(chunk, 0, None)
        units = UNIT.findall(chunk, start.end() - 1)
        state, count = self.run(0, units.pop())
        return ChunkMap(chunk[:start.end() - 1], count + sum(map(self._unit, units)), state)

    def compose(self, first: ChunkMap, second: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks."""
        if first.state is None:
            return ChunkMap(first.head + second.head, second.count, second.state)
        state, added = self.run(first.state, second.head)
        return ChunkMap(first.head, first.count + added + second.count, state if second.state is None else second.state)

    def count(self, text: str) -> int:
        """Number of tokens of a whole text."""
        if not text:
            return 0
        if len(self.states) > self.most_states:
            self._forget()
        if len(self.units) > self.most_states:
            self.units.clear()
        text = " " + text.replace("▁", " ")
        if len(text) <= self.chunk_chars:
            return sum(map(self._unit, UNIT.findall(text)))
        chunks = (text[i:i + self.chunk_chars] for i in range(0, len(text), self.chunk_chars))
        return reduce(self.compose, map(self.chunk_map, chunks), ChunkMap("", 0, 0)).count


@lru_cache(maxsize=1)
def compiled(model_file: str) -> TokenTransducer:
    """The transducer of this process, which the next task goes on with."""
    return TokenTransducer(model_file)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for each row.

    Rows are counted one by one, whole and without a shuffle: repeated rows stay,
    a null or empty text has no tokens, a null ``doc_id`` is kept.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model_file)
        for batch in batches:
            counts = [transducer.count(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    source = texts(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return (source.mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
