"""Byte-level BPE vocabularies in the JSON format of the tokenizers library."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import regex
import tiktoken
from pyspark.sql import SparkSession

# Pre-tokens of byte-level BPE: English clitics, words, numbers, other signs, white space.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: itself if printable, else the next one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes, merge ranks and special tokens of one vocabulary."""

    spec: str

    @cached_property
    def _model(self) -> dict:
        return json.loads(self.spec)["model"]

    @cached_property
    def special(self) -> dict[str, int]:
        return {t["content"]: t["id"] for t in json.loads(self.spec)["added_tokens"]}

    @cached_property
    def tokens(self) -> list[bytes]:
        """Bytes of every token by id."""
        letters = _byte_letters()
        out = [b""] * (1 + max([*self._model["vocab"].values(), *self.special.values()]))
        for token, number in self._model["vocab"].items():
            if token not in self.special:
                out[number] = bytes(letters[c] for c in token)
        for token, number in self.special.items():
            out[number] = token.encode()
        return out

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Left, right and merged token of every merge, in order of rank."""
        ids = self._model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in self._model["merges"]]
        return tuple(np.array(x, np.int64) for x in zip(*((ids[a], ids[b], ids[a + b]) for a, b in pairs)))

    @cached_property
    def byte_ids(self) -> np.ndarray:
        """Token id of every single byte."""
        ids = self._model["vocab"]
        return np.array([ids[c] for c, _ in sorted(_byte_letters().items(), key=lambda x: x[1])], np.int64)

    @cached_property
    def special_pattern(self) -> regex.Pattern | None:
        longest_first = sorted(self.special, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """A fast encoder with the same ids; token ids must rise with merge rank."""
        ranks = {t: i for i, t in enumerate(self.tokens) if t and t.decode("utf-8", "replace") not in self.special}
        return tiktoken.Encoding("vocabulary", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=self.special)


@lru_cache(maxsize=2)
def _vocabulary(spec: str) -> Vocabulary:
    return Vocabulary(spec)


def shared_vocabulary(spark: SparkSession, path: str):
    """Read a vocabulary file once and send it to the executors; returns a function that gives it there.

    Its size is that of the file, a few megabytes, whatever the data.
    """
    with open(path, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    return lambda: _vocabulary(spec.value)
