"""Token counts from a finite-state transducer compiled from a tokenizer.

The transducer reads the bytes of a word; each transition carries by how
many tokens the count changes.  Transitions are compiled when first needed.
A text is cut into chunks, each read without knowing what comes before it.
What a chunk does to any state it may start in is its state map: the count
between its first and last sure cut, with the text outside them still open.
State maps compose, in any grouping, so the chunks of a text are counted in
parallel and then combined pairwise.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm import tokens

CHUNK_CHARS = 16_384

# Transitions kept by each worker process before it starts afresh.
MAX_TRANSITIONS = 1_500_000

# A pre-token always starts at a space that a visible character follows, and
# the text before it is split as it would be alone.  "<" may start a special
# token, which changes how the spaces before it are split.
_CUT = re.compile(r" (?=[^\s<])")

STATE_MAP = "struct<first: string, inner: bigint, last: string>"


def _visible_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file:
    itself if it is visible in Latin-1, else the next free one from 256 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Transducer:
    """Counts tokens of pre-tokens, byte by byte.

    A byte sequence has one valid split into tokens: the one whose
    neighbours, encoded together, stay as they are.  So the last token of a
    prefix follows from the tokens that can end there and from the last
    token before each of them.  A state holds just that for every start
    from which a longer token may still grow: the place reached in the tree
    of tokens, the last token before it, and the count up to it, relative
    to the present count.
    """

    def __init__(self, tokenizer_file: bytes):
        spec = json.loads(tokenizer_file)
        to_byte = _visible_bytes()
        self.special = [t["content"] for t in spec["added_tokens"]]
        ids = {bytes(map(to_byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()
               if token not in self.special}
        self._spelled = {i: token for token, i in ids.items()}
        self._merge = tiktoken.Encoding("merges", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ids,
                                        special_tokens={})._encode_single_piece
        self._tree: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        nodes = 1
        for token, i in ids.items():
            node = 0
            for byte in token:
                key = node << 8 | byte
                if key not in self._tree:
                    self._tree[key] = nodes
                    nodes += 1
                node = self._tree[key]
            self._token_at[node] = i
        self._fits: dict[tuple[int, int], bool] = {}
        self._reset()
        self._special_split = tokens.special_splitter(self.special)
        self._words = tokens.Memo(self.count_bytes)

    def _reset(self) -> None:
        start = ((0, -1, 0),)
        self._states = [start]
        self._numbers = {start: 0}
        self._steps: dict[int, tuple[int, int]] = {}
        self._fits.clear()

    def _neighbours(self, left: int, right: int) -> bool:
        if left < 0:
            return True
        known = self._fits.get((left, right))
        if known is None:
            known = self._merge(self._spelled[left] + self._spelled[right]) == [left, right]
            self._fits[left, right] = known
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        grown = []
        for node, before, count in self._states[state]:
            node = self._tree.get(node << 8 | byte)
            if node is None:
                continue
            grown.append((node, before, count))
            token = self._token_at.get(node)
            if token is not None and self._neighbours(before, token):
                last, change = token, count + 1
        target = (*((node, before, count - change) for node, before, count in grown), (0, last, 0))
        number = self._numbers.setdefault(target, len(self._states))
        if number == len(self._states):
            self._states.append(target)
        step = self._steps[state << 8 | byte] = number, change
        return step

    def count_bytes(self, word: bytes) -> int:
        """Tokens of one pre-token."""
        if len(self._steps) > MAX_TRANSITIONS:
            self._reset()
        state = total = 0
        steps = self._steps
        for byte in word:
            state, change = steps.get(state << 8 | byte) or self._compile(state, byte)
            total += change
        return total

    def count(self, text: str) -> int:
        """Tokens of any text; a special string in it is one token."""
        return sum(1 if part in self.special else sum(map(self._words.__getitem__, tokens.pretokens(part)))
                   for part in self._special_split(text))

    def state_map(self, chunk: str) -> tuple[str, int, str | None]:
        """(text before the first cut, tokens between, text from the last cut)."""
        first = _CUT.search(chunk)
        if not first:
            return chunk, 0, None
        last = len(chunk)
        while not _CUT.match(chunk, last):
            last = chunk.rindex(" ", 0, last)
        return chunk[:first.start()], self.count(chunk[first.start():last]), chunk[last:]

    def compose(self, a: tuple, b: tuple) -> tuple[str, int, str | None]:
        """The state map of two neighbouring chunks read one after the other."""
        if a[2] is None:
            return a[0] + b[0], b[1], b[2]
        if b[2] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.count(a[2] + b[0]) + b[1], b[2]

    def total(self, maps: list[tuple]) -> int:
        """Tokens of a text from the state maps of its chunks, combined pairwise."""
        while len(maps) > 1:
            pairs = [self.compose(*maps[i:i + 2]) for i in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[len(maps) - len(maps) % 2:]
        first, inner, last = maps[0]
        return self.count(first) + inner + (self.count(last) if last else 0)


@lru_cache(maxsize=2)
def transducer(tokenizer_file: bytes) -> Transducer:
    """The transducer of this worker process for a tokenizer."""
    return Transducer(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                 chunk: int = CHUNK_CHARS) -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's text.

    A null text counts as empty and has no tokens; a null key stays null.
    Repeated rows come back as often as they came.
    """
    tokenizer_file = docs.sparkSession.sparkContext.broadcast(tokens.read_file(tokenizer_path))

    @F.pandas_udf(STATE_MAP)
    def state_maps(chunks: pd.Series) -> pd.DataFrame:
        machine = transducer(tokenizer_file.value)
        return pd.DataFrame(list(map(machine.state_map, chunks)), columns=["first", "inner", "last"])

    @F.pandas_udf("bigint")
    def totals(maps: pd.Series) -> pd.Series:
        machine = transducer(tokenizer_file.value)
        return maps.map(lambda row: machine.total([(m["first"], m["inner"], m["last"]) for m in row]))

    texts = docs.select(F.col(key).alias("__key"), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    chunks = (texts.select("__key", "__text", F.xxhash64("__text").alias("__hash"),
                           F.explode(F.sequence(F.lit(0), F.floor(F.length("__text") / chunk).cast("int")))
                           .alias("__no"))
              .select("__key", "__hash", F.octet_length("__text").cast("long").alias("n_bytes"), "__no",
                      state_maps(F.substring("__text", F.col("__no") * chunk + 1, F.lit(chunk))).alias("__map")))
    # Equal rows meet here: their chunks are combined once, and the count of
    # first chunks says how many rows there were.
    return (chunks.groupBy("__key", "__hash", "n_bytes")
            .agg(F.sort_array(F.collect_set(F.struct("__no", "__map"))).alias("__maps"),
                 F.count_if(F.col("__no") == 0).cast("int").alias("__rows"))
            .select(F.col("__key").alias(key), "n_bytes", totals("__maps.__map").alias("n_tokens"), "__rows")
            .select(key, "n_bytes", "n_tokens", F.explode(F.sequence(F.lit(1), "__rows")).alias("__row"))
            .drop("__row"))
