"""Encode text as token IDs using a `tokenizers` file, caching the IDs of each distinct word.

The result is exact for tokenizers whose pre-tokens never span a word and its trailing whitespace,
such as byte-level BPE and BPE with end-of-word suffixes. Others are rejected at load time.
"""

import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_BYTES = 4
CACHED_WORDS, LONGEST_CACHED_WORD = 500_000, 32

# Characters with the Unicode White_Space property.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACED_WORD = re.compile(rf"[{WHITE_SPACE}]*+[^{WHITE_SPACE}]++|[{WHITE_SPACE}]++")
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,:;!?"
_PLAIN_WORD = re.compile(rf"( ?[{_LETTERS}]+)([{_PUNCTUATION}]*)")
_PROBE_TEXT = f"It's  a probe,\n\n\tof 12 345 Words.\n Été !\r\nend iPod?! {_LETTERS} "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class _WordCache(dict):
    """A cache of ``compute`` results for short words, limited to about 80 MB.

    Frequent words tend to appear first, so a full cache does not evict entries. It is cleared
    only after many misses, in case the word distribution has changed.
    """

    def __init__(self, compute: Callable[[str | bytes], bytes]):
        super().__init__()
        self.compute, self.misses = compute, 0

    def __missing__(self, word: str | bytes) -> bytes:
        value = self.compute(word)
        self.misses += 1
        if self.misses % (20 * CACHED_WORDS) == 0:
            self.clear()
        if len(self) < CACHED_WORDS and len(word) <= LONGEST_CACHED_WORD:
            self[word] = value
        return value


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes whole texts as token IDs without adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._ignores_spaces = not self._encode_directly(" \t\n\v\f\r")
        for char_map in (self._spelling_of_letters(), None):
            self._spelling, self._known = char_map, _WordCache(self._encode_word)
            if self.ids(_PROBE_TEXT) == self._encode_directly(_PROBE_TEXT):
                return
        raise ValueError("This tokenizer cannot be applied word by word.")

    def _spelling_of_letters(self) -> dict[int, str] | None:
        """Map each letter and a leading space to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if pre_tokenizer is None or not all(
            text.strip(f" {_LETTERS}{_PUNCTUATION}") for text in added
        ):
            return None

        def preprocess(text: str) -> str:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )

        space = preprocess(" a").removesuffix(preprocess("a"))
        return str.maketrans(
            {" ": space} | {letter: preprocess(letter) for letter in _LETTERS}
        )

    def _encode_directly(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_word(self, word: str | bytes) -> bytes:
        """Encode a word. A plain word is one pre-token and goes straight to the model (3x faster)."""
        word = word if isinstance(word, str) else word.decode()
        if not (plain_match := self._spelling and _PLAIN_WORD.fullmatch(word)):
            return self._encode_directly(word)
        letters, punctuation = plain_match.groups()
        tokens = self._model.tokenize(letters.translate(self._spelling))
        return _pack_ids([token.id for token in tokens]) + self._known[punctuation]

    def ids(self, text: str) -> bytes:
        """Return the token IDs packed as little-endian unsigned 32-bit integers."""
        words = (
            text.encode().split()
            if self._ignores_spaces
            else _SPACED_WORD.findall(text)
        )
        return b"".join(map(self._known.__getitem__, words))

    def count(self, text: str) -> int:
        return len(self.ids(text)) // ID_BYTES


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer definition and return a function that tasks call to get the encoder.

    The file does not need to exist on the executors.
    """
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    return lambda: _get_worker_encoder(definition.value)
