"""Token ids of whole texts, remembered by word.

A byte-level BPE never merges across the start of a word that follows a single space, so the ids of a
text are the ids of its space-led words, one after the other. Words repeat far more often than texts,
and a worker that remembers them encodes several times faster than one that encodes every text anew.

New words are encoded by ``tiktoken``, which takes a quarter of the time that ``tokenizers`` takes for a
single word. Both read the same vocabulary and give the same ids; the tests compare them.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the byte-level BPE cuts a text before it merges bytes (the vocabulary's published pattern).
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE_BESIDE_SPACE = re.compile(r" (?:\s|(?<=\s ))")
_CUT = "\x00"
#: The vocabulary's one special token; its id follows those of all others. It is found in texts as well.
SPECIAL = "<|endoftext|>"
#: Longer words are rare, or whole texts without spaces: they are encoded but not remembered.
LONGEST_REMEMBERED = 64


class WordIds(dict):
    """Maps a word, with the space before it, to its ids as 32-bit integers in a row (little-endian on every platform Spark runs Python on).

    At most ``limit`` words are remembered; then the memory starts afresh.
    """

    def __init__(self, folder: str, limit: int = 600_000):
        import tiktoken

        super().__init__()
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        self._ids = encoding.encode_ordinary
        self._special_ids = functools.partial(encoding.encode, allowed_special="all")
        self._limit = limit

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self._ids(word)).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= self._limit:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for null or empty text."""
        if not text:
            return b""
        if SPECIAL in text:
            return array("I", self._special_ids(text)).tobytes()
        if _CUT in text or _SPACE_BESIDE_SPACE.search(text):  # a run of white space is merged as a whole
            return array("I", self._ids(text)).tobytes()
        return b"".join(map(self.__getitem__, text.replace(" ", _CUT + " ").split(_CUT)))


@functools.lru_cache(maxsize=2)
def word_ids(folder: str | None = None) -> WordIds:
    """The word memory of this worker process, kept from task to task.

    ``folder`` holds the vocabulary on every worker; None: the folder that ``TOKENIZER_DIR`` names there.
    """
    return WordIds(folder or os.environ["TOKENIZER_DIR"])
